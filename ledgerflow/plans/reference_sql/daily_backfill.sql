-- Stored summary after running every run date in order: each completed date d is summarised over
-- stored rows plus rows inserted by run dates up to d.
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
f AS (SELECT * FROM cand QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY run_date, ingest_seq) = 1),
ins AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM tx_loaded t WHERE t.tx_id = f.tx_id)),
done AS (SELECT run_date AS d FROM passed WHERE run_date NOT IN (SELECT run_date FROM blocked)),
seen AS (
  SELECT done.d, t.category, t.amount FROM tx_loaded t JOIN done ON t.tx_date = done.d
  UNION ALL
  SELECT done.d, i.category, i.amount FROM ins i JOIN done ON i.tx_date = done.d WHERE i.run_date <= done.d),
n AS (
  SELECT d AS summary_date, category, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount, CAST(COUNT(*) AS BIGINT) AS tx_count,
         CAST(CAST((2 * CAST(SUM(amount) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS avg_amount, CAST(MAX(amount) AS DECIMAL(12,2)) AS max_amount,
         CAST(d AS TIMESTAMP) + INTERVAL 6 HOUR AS processed_at
  FROM seen WHERE category IS NOT NULL GROUP BY d, category),
o AS (SELECT DISTINCT * FROM category_daily)
SELECT * FROM n
UNION ALL
SELECT summary_date, category, CAST(total_amount AS DECIMAL(22,2)), CAST(tx_count AS BIGINT), avg_amount, max_amount,
       timezone('UTC', processed_at)
FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.summary_date = o.summary_date AND n.category = o.category)
