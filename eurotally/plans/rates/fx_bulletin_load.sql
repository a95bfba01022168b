-- The cells of rate bulletins that are valid quotes.
SELECT bulletin_id, upper(name) AS currency, rate_date, published_at, try_cast(trim(cell, ' ') AS DOUBLE) AS rate
FROM (UNPIVOT fx_bulletins ON COLUMNS(* EXCLUDE (bulletin_id, published_at, rate_date)) INTO NAME name VALUE cell)
WHERE rate_date IS NOT NULL AND regexp_full_match(cell, ' *[0-9]+(\.[0-9]+)? *') AND isfinite(rate) AND rate > 0
