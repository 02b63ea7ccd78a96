-- KPI report of the first run date after its daily run; empty when the date stops.
WITH cats AS (SELECT DISTINCT category FROM merchant_catalog WHERE category IS NOT NULL),
b AS (
  SELECT i.*, TRY_CAST(TRY_CAST(i.amount AS VARCHAR) AS DECIMAL(12,2)) AS bound,
         EXISTS (SELECT 1 FROM cats c WHERE c.category = i.category) AS cat_ok
  FROM tx_incoming i),
v AS (
  SELECT b.*, (COALESCE(bound > 0, false) AND COALESCE(tx_id, '') <> '' AND cat_ok) AS clean FROM b),
passed AS (SELECT run_date FROM v GROUP BY run_date HAVING NOT (COUNT(*) FILTER (WHERE NOT clean) * 10 > COUNT(*))),
blocked AS (SELECT run_date FROM v WHERE clean GROUP BY run_date
            HAVING COUNT(*) FILTER (WHERE user_id IS NULL OR tx_date IS NULL) > 0),
cand AS (
  SELECT tx_id, user_id, bound AS amount, COALESCE(currency, 'PLN') AS currency, merchant, category,
         tx_date, run_date, ingest_seq
  FROM v WHERE clean AND run_date IN (SELECT run_date FROM passed) AND run_date NOT IN (SELECT run_date FROM blocked)),
d AS (SELECT MIN(run_date) AS d FROM tx_incoming),
ok AS (SELECT d FROM d WHERE d IN (SELECT run_date FROM passed) AND d NOT IN (SELECT run_date FROM blocked)),
f AS (SELECT * FROM cand WHERE run_date = (SELECT d FROM d)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY ingest_seq) = 1),
ins AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM tx_loaded t WHERE t.tx_id = f.tx_id)),
seen AS (
  SELECT tx_id, category, amount, tx_date FROM tx_loaded WHERE tx_date IN (SELECT d FROM ok)
  UNION ALL
  SELECT tx_id, category, amount, tx_date FROM ins WHERE tx_date IN (SELECT d FROM ok)),
s AS (SELECT category, CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS m, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS sd
      FROM seen WHERE category IS NOT NULL GROUP BY category),
a AS (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM seen JOIN s ON seen.category = s.category
      WHERE (CAST(seen.amount AS DOUBLE) - s.m) / NULLIF(s.sd, 0) > 2.5),
t AS (SELECT tx_date, category, SUM(amount) AS total, COUNT(*) AS cnt FROM seen GROUP BY tx_date, category),
sh AS (SELECT *, SUM(total) OVER () AS day_total FROM t)
SELECT tx_date AS run_date, category, CAST(total AS DECIMAL(22,2)) AS total_amount, CAST(cnt AS BIGINT) AS tx_count,
       CAST(CAST((2 * CAST(total * 100 AS HUGEINT) * 10000 + CAST(day_total * 100 AS HUGEINT))
                 // (2 * CAST(day_total * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(5,4)) AS revenue_share,
       a.n AS anomaly_count, CASE WHEN a.n > 10 THEN 'ALERT' ELSE 'OK' END AS status
FROM sh, a
