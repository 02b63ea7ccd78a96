-- Stored transactions whose latest delivered amount differs from the stored one.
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
latest AS (
  SELECT tx_id, bound, run_date FROM v WHERE clean
  QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY ingest_seq DESC) = 1)
SELECT s.tx_id, s.amount AS stored_amount, l.bound AS latest_amount, l.bound - s.amount AS amount_change,
       l.run_date AS latest_run_date
FROM stored s JOIN latest l USING (tx_id) WHERE s.amount <> l.bound
