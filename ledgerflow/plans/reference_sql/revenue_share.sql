-- Each category's share of its day's revenue and its average ticket.
WITH t AS (SELECT tx_date, category, SUM(amount) AS total, COUNT(*) AS n FROM tx_loaded GROUP BY tx_date, category),
d AS (SELECT *, SUM(total) OVER (PARTITION BY tx_date) AS day_total FROM t)
SELECT tx_date AS summary_date, category, CAST(total AS DECIMAL(22,2)) AS total_amount, CAST(n AS BIGINT) AS tx_count,
       CAST(CAST((2 * CAST(total * 100 AS HUGEINT) * 10000 + CAST(day_total * 100 AS HUGEINT))
                 // (2 * CAST(day_total * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(5,4)) AS revenue_share,
       CAST(CAST((2 * CAST(total * 100 AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS avg_tx_value
FROM d
ORDER BY summary_date, total_amount DESC, category NULLS LAST
