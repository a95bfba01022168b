-- Derivative trips from flat to flat.
WITH legs AS (
    SELECT d.*, trade_ts,
           sum(quantity) OVER (PARTITION BY statement_id, asset_class, d.symbol ORDER BY trade_ts, line_no) AS held
    FROM derivative_leg_ledger d
    JOIN trade_legs_in_eur USING (statement_id, line_no)
    WHERE d.symbol IS NOT NULL AND quantity <> 0
), numbered AS (
    SELECT *, count(*) FILTER (held = 0) OVER (
        PARTITION BY statement_id, asset_class, symbol ORDER BY trade_ts, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS trip_no
    FROM legs
)
SELECT statement_id, asset_class, symbol, trip_no, count(*) AS legs, min(trade_ts) AS opened_ts,
       if(bool_or(held = 0), max(trade_ts), NULL) AS closed_ts, max(abs(held)) AS peak_quantity,
       coalesce(sum(cash_flow_eur), 0) AS pnl_eur
FROM numbered
GROUP BY ALL
