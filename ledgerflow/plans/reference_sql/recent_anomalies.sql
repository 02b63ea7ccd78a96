-- The 20 largest anomalies detected at or after 2025-04-12 06:00 UTC minus 7 days.
SELECT tx_id, user_id, amount, reason, detected_at
FROM anomaly_log
WHERE detected_at >= TIMESTAMPTZ '2025-04-12 06:00:00+00' - INTERVAL 7 DAY
ORDER BY amount DESC, tx_id, detected_at, id
LIMIT 20
