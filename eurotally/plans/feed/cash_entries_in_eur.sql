-- The usable cash entries of the feed in EUR, with the security that each names.
SELECT statement_id, line_no, section, e.currency, cash_date, amount,
       amount / if(e.currency = 'EUR', 1, r.rate) AS amount_eur,
       regexp_extract(compact, '^[^(]*') AS symbol,
       nullif(regexp_extract(compact, '^[^(]*\(([^)]*)', 1), '') AS security_id,
       CASE WHEN section <> 'Interest'
            THEN coalesce(nullif(regexp_extract(security_id, '^\D*'), ''), 'CFD') END AS country,
       CASE WHEN section <> 'Interest'
            THEN if(section = '871(m) Withholding' OR symbol LIKE '%n', 'CFDs', 'Stocks') END AS asset
FROM (SELECT *, if(section = 'Interest', NULL, replace(description, ' ', '')) AS compact FROM distinct_entries) e
LEFT JOIN fx_daily_rates r ON r.currency = e.currency AND r.rate_date = e.cash_date
WHERE section IN ('Dividends', 'Withholding Tax', '871(m) Withholding', 'Interest')
  AND cash_date IS NOT NULL AND amount_eur IS NOT NULL
