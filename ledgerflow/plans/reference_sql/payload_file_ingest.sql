-- Partner payload lines that are JSON objects, bound to the transaction columns.
WITH o AS (SELECT * FROM tx_payloads WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
x AS (
  SELECT file_name, line_no, landed_at, payload,
         json_type(payload, '$.user_id') AS tu, json_extract_string(payload, '$.user_id') AS su,
         json_type(payload, '$.amount') AS ta, json_extract_string(payload, '$.amount') AS sa,
         json_type(payload, '$.tx_date') AS td, json_extract_string(payload, '$.tx_date') AS sd
  FROM o)
SELECT file_name, line_no,
       CASE WHEN json_type(payload, '$.tx_id') = 'VARCHAR' THEN json_extract_string(payload, '$.tx_id') END AS tx_id,
       CASE WHEN tu IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(su AS INTEGER)
            WHEN tu = 'VARCHAR' AND regexp_matches(su, '^[+-]?[0-9]+$') THEN TRY_CAST(su AS INTEGER) END AS user_id,
       CASE WHEN ta IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(sa AS DECIMAL(12,2))
            WHEN ta = 'VARCHAR' AND regexp_matches(sa, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(sa AS DECIMAL(12,2)) END AS amount,
       COALESCE(CASE WHEN json_type(payload, '$.currency') = 'VARCHAR' THEN json_extract_string(payload, '$.currency') END,
                'PLN') AS currency,
       CASE WHEN json_type(payload, '$.merchant') = 'VARCHAR' THEN json_extract_string(payload, '$.merchant') END AS merchant,
       CASE WHEN json_type(payload, '$.category') = 'VARCHAR' THEN json_extract_string(payload, '$.category') END AS category,
       CASE WHEN td = 'VARCHAR' AND regexp_matches(sd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(sd AS DATE) END AS tx_date,
       landed_at
FROM x
