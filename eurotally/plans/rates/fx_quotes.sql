-- The usable quotes of the rate table.
SELECT currency, rate_date, rate
FROM fx_rates
WHERE isfinite(rate) AND rate > 0 AND currency <> 'EUR'
