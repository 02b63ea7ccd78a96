-- Partner lines that are empty or not JSON objects.
SELECT file_name, line_no, payload, landed_at
FROM tx_payloads
WHERE COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) END, '') <> 'OBJECT'
