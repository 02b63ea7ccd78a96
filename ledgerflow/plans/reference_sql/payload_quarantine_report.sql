-- Per partner file: lines, malformed lines and the first malformed line.
WITH p AS (
  SELECT *, COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) END, '') <> 'OBJECT' AS bad
  FROM tx_payloads)
SELECT file_name, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS malformed_lines,
       MIN(CASE WHEN bad THEN line_no END) AS first_malformed_line, MIN(landed_at) AS landed_at
FROM p GROUP BY file_name
