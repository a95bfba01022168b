-- The four exported reports of each statement's latest upload.
-- Read statement_store_upsert as statement_lines.
SELECT statement_id, 'pl_' || report AS report, currency, asset, 'All' AS country, realized_pl AS amount,
       pl_eur AS amount_eur, profit_eur, loss_eur
FROM trade_report
WHERE NOT is_total
UNION ALL
SELECT statement_id, report, currency, asset, country, amount, amount_eur, NULL, NULL
FROM dividend_report
WHERE NOT is_total
