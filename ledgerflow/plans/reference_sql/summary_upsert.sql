-- The stored summary after merging fresh summaries of dates from 2025-03-01.
WITH n AS (
  SELECT tx_date AS summary_date, category, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount,
         CAST(COUNT(*) AS BIGINT) AS tx_count, CAST(CAST((2 * CAST(SUM(amount) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS avg_amount, CAST(MAX(amount) AS DECIMAL(12,2)) AS max_amount,
         TIMESTAMPTZ '2025-04-10 06:00:00+00' AS processed_at
  FROM tx_loaded WHERE tx_date >= DATE '2025-03-01' AND category IS NOT NULL GROUP BY tx_date, category),
o AS (SELECT DISTINCT * FROM category_daily)
SELECT * FROM n
UNION ALL
SELECT summary_date, category, CAST(total_amount AS DECIMAL(22,2)), CAST(tx_count AS BIGINT), avg_amount, max_amount,
       processed_at
FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.summary_date = o.summary_date AND n.category = o.category)
