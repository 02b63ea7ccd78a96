-- Rejected rows whose category is right but for case and outer spaces, loaded after the daily batches.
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
plain AS (SELECT lower(trim(category, ' ')) AS p, MIN(category) AS fixed FROM cats GROUP BY 1 HAVING COUNT(*) = 1),
repaired AS (
  SELECT v.*, p.fixed FROM v JOIN plain p ON p.p = lower(trim(v.category, ' '))
  WHERE NOT cat_ok AND run_date IN (SELECT run_date FROM loads)
    AND bound > 0 AND COALESCE(tx_id, '') <> '' AND user_id IS NOT NULL AND tx_date IS NOT NULL),
f AS (SELECT * FROM repaired QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY ingest_seq) = 1)
SELECT tx_id, user_id, bound AS amount, COALESCE(currency, 'PLN') AS currency, merchant, fixed AS category, tx_date,
       category AS received_category, run_date, ingest_seq
FROM f WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.tx_id = f.tx_id)
