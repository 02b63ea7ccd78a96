-- Daily category summary with the exact half-up average.
SELECT tx_date AS summary_date, category,
       CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(COUNT(*) AS BIGINT) AS tx_count,
       CAST(CAST((2 * CAST(SUM(amount) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(12,2)) AS avg_amount,
       CAST(MAX(amount) AS DECIMAL(12,2)) AS max_amount
FROM tx_loaded
GROUP BY tx_date, category
ORDER BY summary_date, total_amount DESC, category NULLS LAST
