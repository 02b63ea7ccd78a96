-- The bronze table holds every received row unchanged.
SELECT tx_id, user_id, amount, currency, merchant, category, tx_date, run_date, ingest_seq, received_at FROM tx_incoming
