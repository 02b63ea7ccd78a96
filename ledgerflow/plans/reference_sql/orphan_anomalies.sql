-- Logged anomalies whose transaction is not stored.
SELECT a.* FROM anomaly_log a WHERE NOT EXISTS (SELECT 1 FROM tx_loaded t WHERE t.tx_id = a.tx_id)
