-- Per run date: late, early and undated rows, the largest lag and the late dates touched.
SELECT run_date, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE tx_date < run_date) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE tx_date > run_date) AS BIGINT) AS early_rows,
       CAST(COUNT(*) FILTER (WHERE tx_date IS NULL) AS BIGINT) AS undated_rows,
       CAST(COALESCE(MAX(CASE WHEN tx_date < run_date THEN date_diff('day', tx_date, run_date) END), 0) AS INTEGER)
         AS max_days_late,
       CAST(COUNT(DISTINCT CASE WHEN tx_date < run_date THEN tx_date END) AS BIGINT) AS late_dates
FROM tx_incoming GROUP BY run_date
