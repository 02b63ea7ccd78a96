-- Anomaly count per stored date and its alert status.
WITH s AS (
  SELECT tx_date, category, CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS m, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS sd
  FROM tx_loaded WHERE category IS NOT NULL GROUP BY tx_date, category),
f AS (
  SELECT t.tx_id, t.tx_date FROM tx_loaded t JOIN s ON t.tx_date = s.tx_date AND t.category = s.category
  WHERE (CAST(t.amount AS DOUBLE) - s.m) / NULLIF(s.sd, 0) > 2.5),
a AS (
  SELECT d.tx_date, CAST(COUNT(f.tx_id) AS BIGINT) AS anomaly_count
  FROM (SELECT DISTINCT tx_date FROM tx_loaded) d LEFT JOIN f ON d.tx_date = f.tx_date GROUP BY d.tx_date)
SELECT tx_date, anomaly_count, CASE WHEN anomaly_count > 10 THEN 'ALERT' ELSE 'OK' END AS status FROM a
