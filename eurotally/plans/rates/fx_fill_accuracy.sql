-- The errors of filling each quote from its neighbours.
WITH errors AS (
    SELECT q.currency, q.rate_date, abs(a.rate - q.rate) / q.rate AS stale,
           abs((a.rate * (b.rate_date - q.rate_date) + b.rate * (q.rate_date - a.rate_date))
               / (b.rate_date - a.rate_date) - q.rate) / q.rate AS linear
    FROM fx_quotes q
    ASOF JOIN fx_quotes a ON a.currency = q.currency AND a.rate_date < q.rate_date
    ASOF JOIN fx_quotes b ON b.currency = q.currency AND b.rate_date > q.rate_date
)
SELECT currency, year(rate_date)::INTEGER AS year, count(*) AS quotes, avg(linear) AS mean_error,
       max(linear) AS worst_error, avg(stale) AS last_quote_mean_error
FROM errors
GROUP BY ALL
