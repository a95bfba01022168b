-- Stock dividends by the kind of instrument.
WITH by_id AS (
    SELECT * FROM instruments QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY symbol) = 1
)
SELECT statement_id, coalesce(if(i.symbol IS NULL, s.kind, i.kind), 'unknown') AS kind, count(*) AS entries,
       count(*) FILTER (i.symbol IS NULL AND s.symbol IS NOT NULL) AS by_symbol, sum(amount_eur) AS amount_eur
FROM cash_entries_in_eur e
LEFT JOIN by_id i ON i.security_id = e.security_id
LEFT JOIN instruments s ON s.symbol = e.symbol
WHERE section = 'Dividends' AND asset = 'Stocks'
GROUP BY 1, 2
