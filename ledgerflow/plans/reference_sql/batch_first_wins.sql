-- One clean row per tx_id, the smallest ingest_seq winning.
WITH cats AS (SELECT DISTINCT category FROM merchant_catalog WHERE category IS NOT NULL),
b AS (
  SELECT i.*, TRY_CAST(TRY_CAST(i.amount AS VARCHAR) AS DECIMAL(12,2)) AS bound,
         EXISTS (SELECT 1 FROM cats c WHERE c.category = i.category) AS cat_ok
  FROM tx_incoming i),
v AS (
  SELECT b.*, (COALESCE(bound > 0, false) AND COALESCE(tx_id, '') <> '' AND cat_ok) AS clean FROM b)
SELECT tx_id, user_id, bound AS amount, COALESCE(currency, 'PLN') AS currency, merchant, category,
       tx_date, run_date, ingest_seq
FROM v WHERE clean
QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY ingest_seq) = 1
