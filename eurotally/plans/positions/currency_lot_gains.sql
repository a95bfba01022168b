-- Foreign cash matched lot by lot.
WITH lots AS (
    SELECT statement_id, b.currency, net_flow, rate,
           sum(abs(net_flow)) OVER (PARTITION BY statement_id, b.currency, net_flow > 0 ORDER BY flow_date) AS upto
    FROM currency_balances b
    JOIN fx_daily_rates r ON r.currency = b.currency AND r.rate_date = b.flow_date
), pairs AS (
    SELECT statement_id, currency, i.rate AS rate_in, o.rate AS rate_out,
           least(i.upto, o.upto) - greatest(i.upto - i.net_flow, o.upto + o.net_flow) AS shared
    FROM lots i
    JOIN lots o USING (statement_id, currency)
    WHERE i.net_flow > 0 AND o.net_flow < 0 AND shared > 0
)
SELECT statement_id, currency, coalesce(sum(shared), 0) AS matched, unmatched,
       coalesce(sum(shared / rate_in), 0) AS cost_eur, coalesce(sum(shared / rate_out), 0) AS proceeds_eur
FROM (SELECT statement_id, currency, sum(net_flow) AS unmatched FROM lots GROUP BY ALL)
LEFT JOIN pairs USING (statement_id, currency)
GROUP BY ALL
