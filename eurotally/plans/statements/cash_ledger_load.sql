-- The typed cash ledger of statement text.
SELECT statement_id, line_no, section, field['Currency'] AS currency, booked_at::DATE AS cash_date,
       numbers[1] AS amount, amount / rate AS amount_eur,
       CASE WHEN section <> 'Interest' THEN regexp_extract(compact, '^[^(]*') END AS symbol,
       CASE WHEN section <> 'Interest'
            THEN coalesce(nullif(regexp_extract(compact, '^[^(]*\(([^)0-9]*)', 1), ''), 'CFD') END AS country,
       CASE WHEN section <> 'Interest'
            THEN if(section = '871(m) Withholding' OR symbol LIKE '%n', 'CFDs', 'Stocks') END AS asset
FROM (SELECT *, replace(field['Description'], ' ', '') AS compact FROM validated_bookings)
WHERE NOT is_trade AND reason IS NULL
