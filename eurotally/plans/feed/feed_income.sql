-- Every usable leg and cash entry as an EUR amount of one kind.
SELECT statement_id, currency, trade_ts::DATE AS day, 'trades' AS kind, pl_eur AS eur FROM trade_legs_in_eur
UNION ALL
SELECT statement_id, currency, cash_date, if(section LIKE '%Withholding%', 'withholding', lower(section)), amount_eur
FROM cash_entries_in_eur
