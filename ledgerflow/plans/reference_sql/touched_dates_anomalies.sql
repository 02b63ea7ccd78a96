-- Transactions of touched dates that are an anomaly only before or only after the load.
WITH cats AS (SELECT DISTINCT category FROM merchant_catalog WHERE category IS NOT NULL),
b AS (
  SELECT i.*, TRY_CAST(TRY_CAST(i.amount AS VARCHAR) AS DECIMAL(12,2)) AS bound,
         EXISTS (SELECT 1 FROM cats c WHERE c.category = i.category) AS cat_ok
  FROM tx_incoming i),
v AS (
  SELECT b.*, (COALESCE(bound > 0, false) AND COALESCE(tx_id, '') <> '' AND cat_ok) AS clean FROM b),
passed AS (SELECT run_date FROM v GROUP BY run_date HAVING NOT (COUNT(*) FILTER (WHERE NOT clean) * 10 > COUNT(*))),
blocked AS (SELECT run_date FROM v WHERE clean GROUP BY run_date
            HAVING COUNT(*) FILTER (WHERE user_id IS NULL OR tx_date IS NULL) > 0),
cand AS (
  SELECT tx_id, user_id, bound AS amount, COALESCE(currency, 'PLN') AS currency, merchant, category,
         tx_date, run_date, ingest_seq
  FROM v WHERE clean AND run_date IN (SELECT run_date FROM passed) AND run_date NOT IN (SELECT run_date FROM blocked)),
f AS (SELECT * FROM cand QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY ingest_seq) = 1),
new AS (SELECT tx_id, user_id, amount, category, tx_date FROM f WHERE NOT EXISTS (SELECT 1 FROM tx_loaded t WHERE t.tx_id = f.tx_id)),
both_loads AS (
  SELECT tx_id, user_id, amount, category, tx_date, false AS is_new FROM tx_loaded UNION ALL SELECT *, true FROM new),
touched AS (SELECT * FROM both_loads WHERE category IS NOT NULL AND tx_date IN (SELECT tx_date FROM new)),
s AS (
  SELECT tx_date, category, AVG(CAST(amount AS DOUBLE)) AS m, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS sd,
         AVG(CAST(amount AS DOUBLE)) FILTER (WHERE NOT is_new) AS old_m, STDDEV_SAMP(CAST(amount AS DOUBLE)) FILTER (WHERE NOT is_new) AS old_sd
  FROM touched GROUP BY tx_date, category),
z AS (
  SELECT t.*, (CAST(amount AS DOUBLE) - m) / NULLIF(sd, 0) AS z,
         CASE WHEN is_new THEN NULL ELSE (CAST(amount AS DOUBLE) - old_m) / NULLIF(old_sd, 0) END AS old_z
  FROM touched t JOIN s USING (tx_date, category))
SELECT tx_id, CASE WHEN COALESCE(z > 2.5, false) THEN 'raised' ELSE 'cleared' END AS change, user_id, amount, category, tx_date,
       ROUND(z, 2) AS z_score
FROM z WHERE COALESCE(z > 2.5, false) <> COALESCE(old_z > 2.5, false)
