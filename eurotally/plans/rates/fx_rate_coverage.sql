-- Feed rows by the kind of rate that they convert at.
WITH dated AS (
    SELECT statement_id, currency, trade_ts::DATE AS rate_date FROM distinct_legs
    UNION ALL
    SELECT statement_id, currency, cash_date FROM distinct_entries
)
SELECT currency, year(rate_date)::INTEGER AS year,
       CASE WHEN currency = 'EUR' THEN 'base'
            WHEN quoted THEN 'quoted'
            WHEN NOT quoted THEN 'filled'
            WHEN currency IN (SELECT currency FROM fx_daily_rates) THEN 'out_of_range'
            ELSE 'unknown_currency' END AS coverage,
       count(*) AS row_count, count(DISTINCT statement_id) AS statement_count,
       min(rate_date) AS first_date, max(rate_date) AS last_date
FROM dated
LEFT JOIN fx_daily_rates USING (currency, rate_date)
WHERE currency IS NOT NULL AND rate_date IS NOT NULL
GROUP BY 1, 2, 3
