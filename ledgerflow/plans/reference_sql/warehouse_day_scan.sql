-- Stored transactions of the latest stored business date.
SELECT * FROM tx_loaded WHERE tx_date = (SELECT MAX(tx_date) FROM tx_loaded)
