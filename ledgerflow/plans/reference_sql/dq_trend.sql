-- The stored data-quality log, newest run date first.
SELECT run_date, total_count, reject_count, reject_rate FROM dq_history ORDER BY run_date DESC
