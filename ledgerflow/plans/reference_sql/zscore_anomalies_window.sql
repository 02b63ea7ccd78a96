-- Received rows scored against their (tx_date, category) group, null keys as groups.
WITH b AS (
  SELECT ingest_seq, tx_id, user_id, category, tx_date,
         TRY_CAST(TRY_CAST(amount AS VARCHAR) AS DECIMAL(12,2)) AS amount
  FROM tx_incoming),
r AS (SELECT * FROM b WHERE amount IS NOT NULL),
s AS (
  SELECT tx_date, category, COUNT(*) AS n, SUM(amount) AS total,
         CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS m, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS sd
  FROM r GROUP BY tx_date, category),
z AS (
  SELECT r.*, s.n, s.total, (CAST(r.amount AS DOUBLE) - s.m) / NULLIF(s.sd, 0) AS z
  FROM r JOIN s ON r.tx_date IS NOT DISTINCT FROM s.tx_date AND r.category IS NOT DISTINCT FROM s.category)
SELECT ingest_seq, tx_id, user_id, amount, category, tx_date,
       CAST(CAST((2 * ABS(CAST(total * 100 AS HUGEINT)) + n) // (2 * n) AS DECIMAL(38,0)) * 0.01
            * SIGN(total) AS DECIMAL(12,2)) AS category_avg,
       ROUND(z, 2) AS z_score
FROM z WHERE z > 2.5
