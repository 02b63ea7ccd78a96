-- Per run date: rejected share and whether it stays within 10%.
WITH cats AS (SELECT DISTINCT category FROM merchant_catalog WHERE category IS NOT NULL),
b AS (
  SELECT i.*, TRY_CAST(TRY_CAST(i.amount AS VARCHAR) AS DECIMAL(12,2)) AS bound,
         EXISTS (SELECT 1 FROM cats c WHERE c.category = i.category) AS cat_ok
  FROM tx_incoming i),
v AS (
  SELECT b.*, (COALESCE(bound > 0, false) AND COALESCE(tx_id, '') <> '' AND cat_ok) AS clean FROM b)
SELECT run_date, CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(*) FILTER (WHERE NOT clean) AS BIGINT) AS rejected_rows,
       CAST(CAST((2 * COUNT(*) FILTER (WHERE NOT clean) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.0001
            AS DECIMAL(6,4)) AS gate_reject_rate,
       NOT (COUNT(*) FILTER (WHERE NOT clean) * 10 > COUNT(*)) AS passed
FROM v GROUP BY run_date
