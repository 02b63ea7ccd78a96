-- Key values occurring more than once where a key should identify one row.
SELECT 'tx_incoming' AS table_name, tx_id AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM tx_incoming WHERE COALESCE(tx_id, '') <> '' GROUP BY tx_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'tx_loaded', tx_id, CAST(COUNT(*) AS BIGINT) FROM tx_loaded WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'anomaly_log', tx_id, CAST(COUNT(*) AS BIGINT) FROM anomaly_log WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'category_daily', k, CAST(COUNT(*) AS BIGINT)
FROM (SELECT strftime(summary_date, '%Y-%m-%d') || '|' || category AS k FROM category_daily) WHERE k IS NOT NULL
GROUP BY k HAVING COUNT(*) > 1
UNION ALL
SELECT 'dq_history', strftime(run_date, '%Y-%m-%d'), CAST(COUNT(*) AS BIGINT) FROM dq_history WHERE run_date IS NOT NULL
GROUP BY run_date HAVING COUNT(*) > 1
