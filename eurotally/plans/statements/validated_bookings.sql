-- The records that book something, each with the reason to reject it, if any.
SELECT b.*, if(field['Currency'] = 'EUR', 1, r.rate) AS rate,
       CASE WHEN field['Currency'] IS NULL OR time_text IS NULL OR (is_trade AND field['Asset Category'] IS NULL)
                THEN 'missing'
            WHEN list_count(numbers) < list_count(number_texts) THEN 'number'
            WHEN booked_at IS NULL THEN 'date'
            WHEN field['Currency'] <> 'EUR' AND r.rate IS NULL THEN 'rate' END AS reason
FROM ledger_records b
LEFT JOIN fx_daily_rates r ON r.currency = field['Currency'] AND r.rate_date = booked_at::DATE
WHERE number_texts[1] <> if(is_trade, 'Realized P/L', 'Amount')
  AND coalesce(field[if(is_trade, 'Header', 'Currency')], '') NOT LIKE '%Total%'
