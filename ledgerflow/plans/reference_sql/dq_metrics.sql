-- Data-quality record per run date.
WITH cats AS (SELECT DISTINCT category FROM merchant_catalog WHERE category IS NOT NULL),
b AS (
  SELECT i.*, TRY_CAST(TRY_CAST(i.amount AS VARCHAR) AS DECIMAL(12,2)) AS bound,
         EXISTS (SELECT 1 FROM cats c WHERE c.category = i.category) AS cat_ok
  FROM tx_incoming i),
v AS (
  SELECT b.*, (COALESCE(bound > 0, false) AND COALESCE(tx_id, '') <> '' AND cat_ok) AS clean FROM b),
c AS (
  SELECT run_date, COUNT(*) AS all_rows, COUNT(*) FILTER (WHERE clean) AS ok,
         COUNT(*) FILTER (WHERE clean AND COALESCE(merchant, '') = '') AS nm,
         SUM(bound) FILTER (WHERE clean) AS total, MAX(bound) FILTER (WHERE clean) AS mx
  FROM v GROUP BY run_date)
SELECT run_date, CAST(ok AS BIGINT) AS total_count, CAST(all_rows - ok AS BIGINT) AS reject_count,
       CAST(CAST((2 * (all_rows - ok) * 10000 + GREATEST(ok, 1)) // (2 * GREATEST(ok, 1)) AS DECIMAL(38,0)) * 0.0001
            AS DECIMAL(24,4)) AS reject_rate,
       CAST(CAST((2 * (all_rows - ok) * 10000 + all_rows) // (2 * all_rows) AS DECIMAL(38,0)) * 0.0001
            AS DECIMAL(6,4)) AS gate_reject_rate,
       CAST(nm AS BIGINT) AS null_merchants,
       COALESCE(CAST(CAST((2 * CAST(total * 100 AS HUGEINT) + ok) // (2 * NULLIF(ok, 0)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(12,2)), 0.00) AS avg_amount,
       CAST(COALESCE(mx, 0) AS DECIMAL(12,2)) AS max_amount
FROM c
