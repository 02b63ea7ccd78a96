-- Partner lines loaded after the daily batches, one batch per UTC landing date, the first line of a tx_id winning.
WITH cats AS (SELECT DISTINCT category FROM merchant_catalog WHERE category IS NOT NULL),
b AS (
  SELECT i.*, TRY_CAST(TRY_CAST(i.amount AS VARCHAR) AS DECIMAL(12,2)) AS bound,
         EXISTS (SELECT 1 FROM cats c WHERE c.category = i.category) AS cat_ok
  FROM tx_incoming i),
v AS (
  SELECT b.*, (COALESCE(bound > 0, false) AND COALESCE(tx_id, '') <> '' AND cat_ok) AS clean FROM b),
loads AS (
  SELECT run_date FROM v GROUP BY run_date
  HAVING COUNT(*) FILTER (WHERE NOT clean) * 10 <= COUNT(*)
     AND COUNT(*) FILTER (WHERE clean AND (user_id IS NULL OR tx_date IS NULL)) = 0),
loaded AS (
  SELECT tx_id, bound AS amount, merchant FROM v WHERE clean AND run_date IN (SELECT run_date FROM loads)
    AND NOT EXISTS (SELECT 1 FROM tx_loaded t WHERE t.tx_id = v.tx_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY ingest_seq) = 1),
stored AS (SELECT tx_id, amount, merchant FROM tx_loaded UNION ALL SELECT tx_id, amount, merchant FROM loaded),
bound AS (
WITH o AS (SELECT * FROM tx_payloads WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
x AS (
  SELECT file_name, line_no, landed_at, payload,
         json_type(payload, '$.user_id') AS tu, json_extract_string(payload, '$.user_id') AS su,
         json_type(payload, '$.amount') AS ta, json_extract_string(payload, '$.amount') AS sa,
         json_type(payload, '$.tx_date') AS td, json_extract_string(payload, '$.tx_date') AS sd
  FROM o)
SELECT file_name, line_no,
       CASE WHEN json_type(payload, '$.tx_id') = 'VARCHAR' THEN json_extract_string(payload, '$.tx_id') END AS tx_id,
       CASE WHEN tu IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(su AS INTEGER)
            WHEN tu = 'VARCHAR' AND regexp_matches(su, '^[+-]?[0-9]+$') THEN TRY_CAST(su AS INTEGER) END AS user_id,
       CASE WHEN ta IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(sa AS DECIMAL(12,2))
            WHEN ta = 'VARCHAR' AND regexp_matches(sa, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(sa AS DECIMAL(12,2)) END AS amount,
       COALESCE(CASE WHEN json_type(payload, '$.currency') = 'VARCHAR' THEN json_extract_string(payload, '$.currency') END,
                'PLN') AS currency,
       CASE WHEN json_type(payload, '$.merchant') = 'VARCHAR' THEN json_extract_string(payload, '$.merchant') END AS merchant,
       CASE WHEN json_type(payload, '$.category') = 'VARCHAR' THEN json_extract_string(payload, '$.category') END AS category,
       CASE WHEN td = 'VARCHAR' AND regexp_matches(sd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(sd AS DATE) END AS tx_date,
       landed_at
FROM x
),
lines AS (
  SELECT p.file_name, p.line_no, p.landed_at, CAST(p.landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date,
         b.* EXCLUDE (file_name, line_no, landed_at),
         COALESCE(b.amount > 0, false) AND COALESCE(b.tx_id, '') <> '' AND b.user_id IS NOT NULL AND b.tx_date IS NOT NULL
           AND EXISTS (SELECT 1 FROM cats c WHERE c.category = b.category) AS good
  FROM tx_payloads p LEFT JOIN bound b USING (file_name, line_no)),
f AS (
  SELECT * FROM lines WHERE good AND landed_date IN (
    SELECT landed_date FROM lines GROUP BY landed_date HAVING COUNT(*) FILTER (WHERE NOT good) * 10 <= COUNT(*))
  QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY landed_at, file_name, line_no) = 1)
SELECT tx_id, user_id, amount, currency, merchant, category, tx_date, file_name, line_no
FROM f WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.tx_id = f.tx_id)
