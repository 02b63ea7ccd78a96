-- Stored transactions breaking each declared rule.
SELECT 'tx_id null' AS rule, CAST(COUNT(*) FILTER (WHERE tx_id IS NULL) AS BIGINT) AS violations FROM tx_loaded
UNION ALL SELECT 'user_id null', CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM tx_loaded
UNION ALL SELECT 'amount null', CAST(COUNT(*) FILTER (WHERE amount IS NULL) AS BIGINT) FROM tx_loaded
UNION ALL SELECT 'amount not positive', CAST(COUNT(*) FILTER (WHERE amount <= 0) AS BIGINT) FROM tx_loaded
UNION ALL SELECT 'currency null', CAST(COUNT(*) FILTER (WHERE currency IS NULL) AS BIGINT) FROM tx_loaded
UNION ALL SELECT 'tx_date null', CAST(COUNT(*) FILTER (WHERE tx_date IS NULL) AS BIGINT) FROM tx_loaded
UNION ALL SELECT 'ingested_at null', CAST(COUNT(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) FROM tx_loaded
