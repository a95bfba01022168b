-- A rate for every day between a currency's first and last quote.
WITH days AS (
    SELECT currency, unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM fx_quotes
    GROUP BY currency
)
SELECT d.currency, d.rate_date,
       CASE WHEN a.rate_date = d.rate_date THEN a.rate
            ELSE a.rate + (b.rate - a.rate) * (d.rate_date - a.rate_date) / (b.rate_date - a.rate_date) END AS rate,
       a.rate_date = d.rate_date AS quoted
FROM days d
ASOF JOIN fx_quotes a ON a.currency = d.currency AND a.rate_date <= d.rate_date
ASOF JOIN fx_quotes b ON b.currency = d.currency AND b.rate_date >= d.rate_date
