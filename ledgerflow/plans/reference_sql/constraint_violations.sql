-- Clean rows per run date that the stored table's rules would refuse.
WITH cats AS (SELECT DISTINCT category FROM merchant_catalog WHERE category IS NOT NULL),
b AS (
  SELECT i.*, TRY_CAST(TRY_CAST(i.amount AS VARCHAR) AS DECIMAL(12,2)) AS bound,
         EXISTS (SELECT 1 FROM cats c WHERE c.category = i.category) AS cat_ok
  FROM tx_incoming i),
v AS (
  SELECT b.*, (COALESCE(bound > 0, false) AND COALESCE(tx_id, '') <> '' AND cat_ok) AS clean FROM b),
c AS (
  SELECT run_date,
         COUNT(*) FILTER (WHERE clean AND tx_id IS NULL) AS r1,
         COUNT(*) FILTER (WHERE clean AND user_id IS NULL) AS r2,
         COUNT(*) FILTER (WHERE clean AND bound IS NULL) AS r3,
         COUNT(*) FILTER (WHERE clean AND bound <= 0) AS r4,
         COUNT(*) FILTER (WHERE clean AND tx_date IS NULL) AS r5
  FROM v GROUP BY run_date)
SELECT run_date, 'tx_id null' AS rule, CAST(r1 AS BIGINT) AS violations FROM c
UNION ALL SELECT run_date, 'user_id null', CAST(r2 AS BIGINT) FROM c
UNION ALL SELECT run_date, 'amount null', CAST(r3 AS BIGINT) FROM c
UNION ALL SELECT run_date, 'amount not positive', CAST(r4 AS BIGINT) FROM c
UNION ALL SELECT run_date, 'tx_date null', CAST(r5 AS BIGINT) FROM c
