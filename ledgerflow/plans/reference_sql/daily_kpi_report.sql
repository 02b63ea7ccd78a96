-- Revenue, count and share per date and category with the date's alert status.
WITH s AS (
  SELECT tx_date, category, CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS m, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS sd
  FROM tx_loaded WHERE category IS NOT NULL GROUP BY tx_date, category),
f AS (
  SELECT t.tx_id, t.tx_date FROM tx_loaded t JOIN s ON t.tx_date = s.tx_date AND t.category = s.category
  WHERE (CAST(t.amount AS DOUBLE) - s.m) / NULLIF(s.sd, 0) > 2.5),
a AS (
  SELECT d.tx_date, CAST(COUNT(f.tx_id) AS BIGINT) AS anomaly_count
  FROM (SELECT DISTINCT tx_date FROM tx_loaded) d LEFT JOIN f ON d.tx_date = f.tx_date GROUP BY d.tx_date),
t AS (SELECT tx_date, category, SUM(amount) AS total, COUNT(*) AS n FROM tx_loaded GROUP BY tx_date, category),
d AS (SELECT *, SUM(total) OVER (PARTITION BY tx_date) AS day_total FROM t)
SELECT d.tx_date AS report_date, category, CAST(total AS DECIMAL(22,2)) AS total_amount, CAST(n AS BIGINT) AS tx_count,
       CAST(CAST((2 * CAST(total * 100 AS HUGEINT) * 10000 + CAST(day_total * 100 AS HUGEINT))
                 // (2 * CAST(day_total * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(5,4)) AS revenue_share,
       a.anomaly_count, CASE WHEN a.anomaly_count > 10 THEN 'ALERT' ELSE 'OK' END AS status
FROM d JOIN a ON d.tx_date = a.tx_date
