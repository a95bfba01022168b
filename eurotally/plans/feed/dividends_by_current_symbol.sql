-- Stock dividends per year under each security's final symbol.
WITH RECURSIVE links AS (
    SELECT symbol, coalesce(successor_symbol, symbol) AS later
    FROM (SELECT symbol FROM instruments UNION SELECT successor_symbol FROM instruments)
    LEFT JOIN instruments USING (symbol)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.symbol, l.later FROM reach r JOIN links l ON l.symbol = r.later
), finals AS (
    SELECT symbol, min(later) AS last_symbol
    FROM reach
    WHERE later IN (SELECT symbol FROM reach WHERE symbol = later)
    GROUP BY symbol
)
SELECT coalesce(last_symbol, symbol) AS current_symbol, year(cash_date)::INTEGER AS year,
       count(DISTINCT symbol) AS symbols, count(*) AS entries, sum(amount_eur) AS amount_eur
FROM cash_entries_in_eur
LEFT JOIN finals USING (symbol)
WHERE section = 'Dividends' AND asset = 'Stocks' AND symbol IS NOT NULL
GROUP BY 1, 2
