-- Stored summary keys that disagree with a recomputation from stored transactions.
WITH st AS (SELECT DISTINCT summary_date, category, total_amount, tx_count FROM category_daily),
c AS (SELECT tx_date, category, SUM(amount) AS total, COUNT(*) AS n FROM tx_loaded
      WHERE tx_date IN (SELECT summary_date FROM category_daily) GROUP BY tx_date, category)
SELECT COALESCE(st.summary_date, c.tx_date) AS summary_date, COALESCE(st.category, c.category) AS category,
       st.total_amount AS stored_total, CAST(c.total AS DECIMAL(22,2)) AS computed_total,
       st.tx_count AS stored_count, CAST(c.n AS BIGINT) AS computed_count
FROM st FULL OUTER JOIN c ON st.summary_date = c.tx_date AND st.category IS NOT DISTINCT FROM c.category
WHERE st.total_amount IS DISTINCT FROM c.total OR CAST(st.tx_count AS BIGINT) IS DISTINCT FROM c.n
