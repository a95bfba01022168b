-- The results that reach no line of the form.
WITH legs AS (
    SELECT *, min(asset) FILTER (asset LIKE '%Stock%') OVER whole AS stock,
           min(asset) FILTER (asset LIKE '%Futures%') OVER whole AS futures,
           bool_or(asset_category LIKE '%Options%') OVER whole AS has_options
    FROM trade_ledger_load
    WINDOW whole AS (PARTITION BY statement_id)
), amounts AS (
    SELECT statement_id,
           CASE WHEN asset_category LIKE '%Options%' OR asset = stock THEN NULL
                WHEN asset = futures AND pl_eur < 0 AND has_options THEN NULL
                WHEN asset = futures THEN if(pl_eur > 0, 'futures_profit', 'futures_loss_without_options')
                WHEN regexp_matches(asset, 'Stock|Futures') THEN 'further_labels'
                WHEN asset LIKE '%CFD%' THEN 'cfds'
                ELSE 'other_assets' END AS omission,
           pl_eur AS eur
    FROM legs
    UNION ALL
    SELECT statement_id, 'domestic_dividends', amount_eur
    FROM cash_ledger_load
    WHERE section = 'Dividends' AND country = 'DE'
)
SELECT statement_id, omission, sum(eur) AS amount_eur
FROM amounts
WHERE omission IS NOT NULL AND eur <> 0
GROUP BY ALL
