-- Fresh detection against the anomaly log: missing and stale ids.
WITH s AS (
  SELECT tx_date, category, CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS m, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS sd
  FROM tx_loaded WHERE category IS NOT NULL GROUP BY tx_date, category),
f AS (
  SELECT DISTINCT t.tx_id FROM tx_loaded t JOIN s ON t.tx_date = s.tx_date AND t.category = s.category
  WHERE (CAST(t.amount AS DOUBLE) - s.m) / NULLIF(s.sd, 0) > 2.5),
l AS (SELECT tx_id, COUNT(*) AS n FROM anomaly_log GROUP BY tx_id)
SELECT COALESCE(f.tx_id, l.tx_id) AS tx_id, CASE WHEN l.tx_id IS NULL THEN 'missing' ELSE 'stale' END AS status,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS log_rows
FROM f FULL OUTER JOIN l ON f.tx_id = l.tx_id
WHERE f.tx_id IS NULL OR l.tx_id IS NULL
