-- The cash ledger once all lines have arrived.
SELECT statement_id, line_no, section, currency, cash_date, amount, amount_eur FROM cash_ledger_load
