-- Rows of dates with late rows that pass as a whole and that the gated stream did not load.
WITH cats AS (SELECT DISTINCT category FROM merchant_catalog WHERE category IS NOT NULL),
b AS (
  SELECT i.*, TRY_CAST(TRY_CAST(i.amount AS VARCHAR) AS DECIMAL(12,2)) AS bound,
         EXISTS (SELECT 1 FROM cats c WHERE c.category = i.category) AS cat_ok
  FROM tx_feed i),
judged AS (
  SELECT b.*, (COALESCE(bound > 0, false) AND COALESCE(tx_id, '') <> '' AND cat_ok) AS clean FROM b),
firsts AS (SELECT run_date, MIN(ingest_seq) AS first_seq FROM tx_feed GROUP BY run_date),
closes AS (
  SELECT a.run_date, MIN(b.first_seq) AS closes_at
  FROM firsts a LEFT JOIN firsts b ON b.run_date > a.run_date GROUP BY a.run_date),
v AS (SELECT j.*, COALESCE(ingest_seq > closes_at, false) AS late FROM judged j JOIN closes USING (run_date)),
streamed AS (
  SELECT run_date FROM v WHERE NOT late GROUP BY run_date
  HAVING COUNT(*) FILTER (WHERE NOT clean) * 10 <= COUNT(*)
     AND COUNT(*) FILTER (WHERE clean AND (user_id IS NULL OR tx_date IS NULL)) = 0),
now AS (
  SELECT run_date FROM v GROUP BY run_date
  HAVING COUNT(*) FILTER (WHERE NOT clean) * 10 <= COUNT(*)
     AND COUNT(*) FILTER (WHERE clean AND (user_id IS NULL OR tx_date IS NULL)) = 0),
have AS (
  SELECT tx_id FROM tx_loaded UNION ALL
  SELECT tx_id FROM v WHERE clean AND NOT late AND run_date IN (SELECT run_date FROM streamed)),
f AS (
  SELECT * FROM v WHERE clean AND run_date IN (SELECT run_date FROM now) AND run_date IN (SELECT run_date FROM v WHERE late)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY ingest_seq) = 1)
SELECT tx_id, user_id, bound AS amount, COALESCE(currency, 'PLN') AS currency, merchant, category, tx_date, run_date, ingest_seq
FROM f WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.tx_id = f.tx_id)
