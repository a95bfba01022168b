-- The usable legs of the feed with asset, rate and EUR result.
WITH labelled AS (
    SELECT *, max(len(string_split(asset_category, '-'))) OVER (PARTITION BY statement_id) = 2 AS has_remarks
    FROM distinct_legs
), rated AS (
    SELECT l.*, if(l.currency = 'EUR', 1, r.rate) AS rate
    FROM labelled l
    LEFT JOIN fx_daily_rates r ON r.currency = l.currency AND r.rate_date = l.trade_ts::DATE
)
SELECT statement_id, line_no, asset_category, currency, symbol, trade_ts, quantity, price, fee, basis, realized_pl,
       code, if(has_remarks, split_part(asset_category, '-', 1), asset_category) AS asset, rate,
       realized_pl / rate AS pl_eur, greatest(pl_eur, 0) AS profit_eur, least(pl_eur, 0) AS loss_eur
FROM rated
WHERE asset_category IS NOT NULL AND trade_ts IS NOT NULL AND realized_pl IS NOT NULL AND rate IS NOT NULL
