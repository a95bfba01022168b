-- Dividends and withholding tax by currency, asset and country, with totals.
SELECT statement_id, if(section = 'Dividends', 'dividends', 'withholding') AS report,
       grouping(c.currency) = 1 AS is_total,
       coalesce(c.currency, 'Sum') AS currency, coalesce(c.asset, 'Sum') AS asset,
       coalesce(c.country, 'Sum') AS country, sum(amount) AS amount, sum(amount_eur) AS amount_eur
FROM cash_ledger_load c
WHERE section <> 'Interest'
GROUP BY GROUPING SETS ((statement_id, report, c.currency, c.asset, c.country), (statement_id, report))
