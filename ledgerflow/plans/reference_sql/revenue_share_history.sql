-- Every stored summary row with its share of that date's total.
WITH d AS (SELECT *, SUM(total_amount) OVER (PARTITION BY summary_date) AS day_total FROM category_daily)
SELECT summary_date, category, total_amount,
       CAST(CAST((2 * CAST(total_amount * 100 AS HUGEINT) * 10000 + CAST(day_total * 100 AS HUGEINT))
                 // (2 * CAST(day_total * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(5,4)) AS share
FROM d
ORDER BY summary_date DESC, total_amount DESC, category NULLS LAST
