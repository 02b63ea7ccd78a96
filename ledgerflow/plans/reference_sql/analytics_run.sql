-- Summary with minimum of the latest stored date.
SELECT category, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount, CAST(COUNT(*) AS BIGINT) AS tx_count,
       CAST(CAST((2 * CAST(SUM(amount) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS avg_amount, CAST(MAX(amount) AS DECIMAL(12,2)) AS max_amount, CAST(MIN(amount) AS DECIMAL(12,2)) AS min_amount
FROM tx_loaded WHERE tx_date = (SELECT MAX(tx_date) FROM tx_loaded) GROUP BY category
