-- Revenue per catalog merchant, names in composed form; all other transactions under null.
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
names AS (SELECT DISTINCT nfc_normalize(merchant) AS merchant FROM merchant_catalog),
sold AS (
  SELECT n.merchant, s.amount FROM stored s LEFT JOIN names n ON n.merchant = nfc_normalize(s.merchant)),
sums AS (SELECT merchant, SUM(amount) AS total, COUNT(*) AS n FROM sold GROUP BY merchant)
SELECT merchant, total AS total_amount, n AS tx_count,
       CAST(CAST((2 * CAST(total * 100 AS HUGEINT) + n) // (2 * n) AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) AS avg_tx_value
FROM sums
UNION ALL
SELECT merchant, 0, 0, NULL FROM names WHERE merchant NOT IN (SELECT merchant FROM sums WHERE merchant IS NOT NULL)
