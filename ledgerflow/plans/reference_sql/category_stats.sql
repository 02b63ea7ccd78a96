-- Mean and sample standard deviation per date and non-null category.
SELECT tx_date, category, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS mean_amount,
       STDDEV_SAMP(CAST(amount AS DOUBLE)) AS std_amount
FROM tx_loaded
WHERE category IS NOT NULL
GROUP BY tx_date, category
