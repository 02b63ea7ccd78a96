-- Users ranked by daily spend, dense rank up to ten.
WITH s AS (SELECT tx_date, user_id, SUM(amount) AS total_spent FROM tx_loaded GROUP BY tx_date, user_id),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY tx_date ORDER BY total_spent DESC) AS rk FROM s)
SELECT tx_date, user_id, CAST(total_spent AS DECIMAL(22,2)) AS total_spent, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 10
