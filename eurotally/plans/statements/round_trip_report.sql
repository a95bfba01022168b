-- The round trips of statement text.
WITH legs AS (
    SELECT *, (fee::DOUBLE - price::DOUBLE * multiplier * quantity::DOUBLE) / rate AS flow,
           count(*) FILTER (regexp_matches(code, '^C($|[^\pL\pN_])')) OVER earlier AS segment_id
    FROM trade_ledger_load
    JOIN derivative_classes ON contains(asset_category, token)
    WINDOW earlier AS (
        PARTITION BY statement_id, asset_class ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT statement_id, asset_class, segment_id, arg_max(symbol, line_no) AS symbol, count(*) AS legs,
       coalesce(sum(flow), 0) AS pnl_eur
FROM legs
GROUP BY ALL
