-- Tax withheld beyond the creditable share, per country.
WITH sourced AS (
    SELECT e.* REPLACE (
        if(regexp_matches(e.security_id, '^[A-Z][A-Z]'), e.security_id[:2], coalesce(issuer_country, 'unknown'))
        AS country
    )
    FROM cash_entries_in_eur e
    LEFT JOIN instruments i ON i.symbol = regexp_replace(e.symbol, 'n$', '')
), symbols AS (
    SELECT statement_id, country, symbol, sum(if(section = 'Dividends', amount_eur, 0)) AS gross,
           -sum(if(section = 'Dividends', 0, amount_eur)) AS withheld, withheld - 0.15 * greatest(gross, 0) AS excess
    FROM sourced
    WHERE symbol IS NOT NULL AND country <> 'DE'
    GROUP BY statement_id, country, symbol
)
SELECT statement_id, country, count(*) AS symbols, sum(gross) AS gross_eur, sum(withheld) AS withheld_eur,
       sum(excess) AS reclaimable_eur
FROM symbols
WHERE round(excess, 6) > 0
GROUP BY ALL
