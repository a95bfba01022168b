-- The rows of the three stored ledgers at the revised rates.
-- Read revised_quotes as fx_quotes.
SELECT * FROM stored_ledger_rows
