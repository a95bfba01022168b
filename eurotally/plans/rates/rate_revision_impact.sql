-- Trading results before and after the bulletins are merged into the rates.
WITH quotes AS (
    SELECT * FROM fx_rate_upsert WHERE isfinite(rate) AND rate > 0
), legs AS (
    SELECT statement_id, currency, trade_ts::DATE AS day, realized_pl
    FROM distinct_legs
    WHERE asset_category IS NOT NULL AND currency IS NOT NULL AND trade_ts IS NOT NULL AND realized_pl IS NOT NULL
), rated AS (
    SELECT statement_id, realized_pl, if(l.currency = 'EUR', 1, o.rate) AS old_rate,
           CASE WHEN l.currency = 'EUR' THEN 1
                WHEN a.rate_date = day THEN a.rate
                ELSE a.rate + (b.rate - a.rate) * (day - a.rate_date) / (b.rate_date - a.rate_date) END AS new_rate
    FROM legs l
    LEFT JOIN fx_daily_rates o ON o.currency = l.currency AND o.rate_date = day
    ASOF LEFT JOIN quotes a ON a.currency = l.currency AND a.rate_date <= day
    ASOF LEFT JOIN quotes b ON b.currency = l.currency AND b.rate_date >= day
)
SELECT statement_id,
       count(*) FILTER (abs(new_rate - old_rate) > 1e-9 * old_rate) AS revised_legs,
       count(*) FILTER (old_rate IS NULL AND new_rate IS NOT NULL) AS recovered_legs,
       coalesce(sum(realized_pl / old_rate), 0) AS old_pl_eur,
       coalesce(sum(realized_pl / new_rate), 0) AS new_pl_eur
FROM rated
GROUP BY statement_id
HAVING revised_legs + recovered_legs > 0
