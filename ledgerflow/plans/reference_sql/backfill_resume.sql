-- Stored transactions after a complete backfill: the stored rows plus one winning row per inserted tx_id.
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
ins AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM tx_loaded t WHERE t.tx_id = f.tx_id))
SELECT tx_id, user_id, amount, currency, merchant, category, tx_date, timezone('UTC', ingested_at) AS ingested_at FROM tx_loaded
UNION ALL
SELECT tx_id, user_id, amount, currency, merchant, category, tx_date, CAST(run_date AS TIMESTAMP) + INTERVAL 6 HOUR FROM ins
