-- Logged anomalies per UTC detection day.
SELECT CAST(timezone('UTC', detected_at) AS DATE) AS detected_date,
       CAST(COUNT(*) AS BIGINT) AS anomaly_rows, CAST(COUNT(DISTINCT tx_id) AS BIGINT) AS distinct_tx
FROM anomaly_log GROUP BY 1
