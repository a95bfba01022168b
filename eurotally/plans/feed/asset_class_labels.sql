-- The label of each class, and what lies under further labels.
WITH tokened AS (
    SELECT *, min(asset) FILTER (contains(asset, token)) OVER (PARTITION BY statement_id, token) AS smallest
    FROM (SELECT *, unnest(['Option', 'Stock', 'CFD', 'Futures']) AS token FROM trade_legs_in_eur)
)
SELECT statement_id, token, bool_or(contains(asset_category, token)) AS present, coalesce(smallest, '') AS label,
       count(DISTINCT asset) FILTER (contains(asset, token) AND asset > smallest) AS other_labels,
       sum(if(contains(asset, token) AND asset > smallest, pl_eur, 0)) AS other_pl_eur
FROM tokened
GROUP BY statement_id, token, smallest
