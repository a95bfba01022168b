-- Results over all statements at four levels.
SELECT tax_year,
       CASE WHEN l.currency IS NOT NULL AND l.asset IS NOT NULL THEN 'detail'
            WHEN l.currency IS NOT NULL THEN 'currency'
            WHEN l.asset IS NOT NULL THEN 'asset'
            ELSE 'year' END AS level,
       coalesce(l.currency, 'All') AS currency, coalesce(l.asset, 'All') AS asset, count(*) AS legs,
       count(DISTINCT account_id) AS account_count, sum(profit_eur) AS profit_eur, sum(loss_eur) AS loss_eur
FROM trade_legs_in_eur l
JOIN statements USING (statement_id)
WHERE tax_year IS NOT NULL
GROUP BY tax_year, CUBE (l.currency, l.asset)
