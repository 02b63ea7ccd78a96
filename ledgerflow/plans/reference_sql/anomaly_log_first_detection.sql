-- The first detection per logged transaction.
SELECT * FROM anomaly_log QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY detected_at, id) = 1
