-- Each day's flow and balance per statement and currency.
WITH movements AS (
    SELECT statement_id, currency, trade_ts::DATE AS flow_date, realized_pl - basis AS amount
    FROM trade_legs_in_eur
    WHERE basis IS NOT NULL
    UNION ALL
    SELECT statement_id, currency, cash_date, amount FROM cash_entries_in_eur
), days AS (
    SELECT statement_id, currency, flow_date, sum(amount) AS net_flow FROM movements GROUP BY ALL
)
SELECT d.*, sum(net_flow) OVER (PARTITION BY statement_id, d.currency ORDER BY flow_date) AS balance,
       balance / if(d.currency = 'EUR', 1, rate) AS balance_eur
FROM days d
LEFT JOIN fx_daily_rates r ON r.currency = d.currency AND r.rate_date = d.flow_date
