-- Stored rows more than 2.5 sample deviations above their date-and-category mean.
WITH s AS (
  SELECT tx_date, category, COUNT(*) AS n, SUM(amount) AS total,
         CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS m, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS sd
  FROM tx_loaded WHERE category IS NOT NULL GROUP BY tx_date, category),
z AS (
  SELECT t.tx_id, t.user_id, t.amount, t.category, t.tx_date,
         CAST(CAST((2 * CAST(s.total * 100 AS HUGEINT) + s.n) // (2 * s.n) AS DECIMAL(38,0)) * 0.01
              AS DECIMAL(12,2)) AS category_avg,
         (CAST(t.amount AS DOUBLE) - s.m) / NULLIF(s.sd, 0) AS z
  FROM tx_loaded t JOIN s ON t.tx_date = s.tx_date AND t.category = s.category)
SELECT tx_id, user_id, CAST(amount AS DECIMAL(12,2)) AS amount, category, tx_date, category_avg,
       ROUND(z, 2) AS z_score,
       '[' || category || '] z-score=' || CAST(CAST(ROUND(z, 2) AS DECIMAL(20,2)) AS VARCHAR)
         || ' | ' || CAST(amount AS VARCHAR) || ' PLN vs category avg ' || CAST(category_avg AS VARCHAR)
         || ' PLN' AS reason
FROM z WHERE z > 2.5
