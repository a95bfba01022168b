-- Income per section at daily rates, last quotes and monthly means.
WITH amounts AS (
    SELECT statement_id, 'Trades' AS section, currency, trade_ts::DATE AS day, realized_pl AS amount, pl_eur AS eur
    FROM trade_legs_in_eur
    UNION ALL
    SELECT statement_id, section, currency, cash_date, amount, amount_eur FROM cash_entries_in_eur
), means AS (
    SELECT currency, date_trunc('month', rate_date) AS month, avg(rate) AS rate FROM fx_quotes GROUP BY ALL
)
SELECT statement_id, section, sum(eur) AS daily_eur,
       sum(amount / if(a.currency = 'EUR', 1, q.rate)) AS last_quote_eur,
       sum(amount / if(a.currency = 'EUR', 1, coalesce(m.rate, q.rate))) AS monthly_mean_eur
FROM amounts a
ASOF LEFT JOIN fx_quotes q ON q.currency = a.currency AND q.rate_date <= a.day
LEFT JOIN means m ON m.currency = a.currency AND m.month = date_trunc('month', a.day)
GROUP BY ALL
