-- Round trips that break the method's assumptions.
WITH legs AS (
    SELECT d.*, quantity,
           trade_ts < lag(trade_ts) OVER segment AS is_back
    FROM derivative_leg_ledger d
    JOIN trade_legs_in_eur USING (statement_id, line_no)
    WINDOW segment AS (PARTITION BY statement_id, asset_class, segment_id ORDER BY line_no)
)
SELECT statement_id, asset_class, segment_id, count(DISTINCT symbol) AS symbols,
       coalesce(sum(quantity), 0) AS net_quantity, bool_or(is_close) AS closed,
       count(*) FILTER (is_back) AS backward_steps, coalesce(sum(cash_flow_eur), 0) AS pnl_eur
FROM legs
GROUP BY ALL
HAVING symbols > 1 OR net_quantity <> 0 OR NOT closed OR backward_steps > 0
