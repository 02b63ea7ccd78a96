-- Received amounts and their two-place money binding.
SELECT ingest_seq, amount AS raw_amount, TRY_CAST(TRY_CAST(amount AS VARCHAR) AS DECIMAL(12,2)) AS bound_amount
FROM tx_incoming
