-- The rows of the three stored ledgers, with those of their values that depend on the rates.
SELECT 'trade_ledger' AS ledger, statement_id, line_no, pl_eur AS eur, [pl_eur, rate, trade_no] AS state
FROM trade_ledger_load
UNION ALL
SELECT 'cash_ledger', statement_id, line_no, amount_eur, [amount_eur] FROM cash_ledger_load
UNION ALL
SELECT 'rejected_lines', statement_id, line_no, 0, [] FROM rejected_lines
