-- Domestic option income by symbol pattern and by issuer.
WITH trips AS (
    SELECT statement_id, pnl_eur, issuer_country,
           coalesce(t.symbol LIKE '%FRE%' OR t.symbol LIKE '%SAP%', false) AS by_pattern,
           coalesce(issuer_country = 'DE', false) AS by_issuer
    FROM feed_round_trips t
    LEFT JOIN instruments i ON i.symbol = regexp_extract(t.symbol, '^[^ ]*')
    WHERE asset_class = 'options'
)
SELECT statement_id, sum(if(by_pattern, pnl_eur, 0)) AS pattern_eur, sum(if(by_issuer, pnl_eur, 0)) AS issuer_eur,
       count(*) FILTER (by_pattern <> by_issuer) AS disagreeing, count(*) - count(issuer_country) AS unknown_issuer
FROM trips
GROUP BY statement_id
