-- Stored spend per user and date.
SELECT tx_date, user_id, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_spent, CAST(COUNT(*) AS BIGINT) AS tx_count
FROM tx_loaded GROUP BY tx_date, user_id
