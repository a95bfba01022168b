-- Realized results against cash flows. Flows are worked out in whole units of 10^-12.
WITH flows AS (
    SELECT *, (fee::DECIMAL(38, 6) * 1000000)::HUGEINT * 1000000
              - (price::DECIMAL(38, 6) * 1000000)::HUGEINT * multiplier
                * (quantity::DECIMAL(38, 6) * 1000000)::HUGEINT AS units
    FROM derivative_leg_ledger
    JOIN trade_legs_in_eur USING (statement_id, line_no)
    JOIN derivative_classes USING (asset_class)
), sums AS (
    SELECT statement_id, asset_class, currency, sum(realized_pl) AS realized_pl,
           coalesce(sum(sign(units) * ((abs(units) + 500000) // 1000000)), 0)::DECIMAL(38, 0) * 0.000001 AS cash_flow,
           sum(pl_eur) AS realized_eur, coalesce(sum(cash_flow_eur), 0) AS cash_flow_eur,
           count(*) - count(units) AS incomplete_legs
    FROM flows
    GROUP BY ALL
)
SELECT *, abs(realized_pl - cash_flow) <= 0.01 AS agrees FROM sums
