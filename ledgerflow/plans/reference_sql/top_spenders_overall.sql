-- Users ranked by spend over all dates, dense rank up to ten.
WITH s AS (SELECT user_id, SUM(amount) AS total_spent FROM tx_loaded GROUP BY user_id),
r AS (SELECT *, DENSE_RANK() OVER (ORDER BY total_spent DESC) AS rk FROM s)
SELECT user_id, CAST(total_spent AS DECIMAL(22,2)) AS total_spent, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 10
