-- The usable quotes once the bulletins are merged in.
SELECT currency, rate_date, rate
FROM fx_rate_upsert
WHERE isfinite(rate) AND rate > 0 AND currency <> 'EUR'
