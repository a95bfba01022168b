-- The typed trade ledger of statement text.
WITH hyphens AS (
    SELECT statement_id, max(len(string_split(field['Asset Category'], '-'))) = 2 AS has_remarks
    FROM ledger_records
    WHERE is_trade
    GROUP BY statement_id
)
SELECT statement_id, line_no, row_number() OVER (PARTITION BY statement_id ORDER BY line_no) - 1 AS trade_no,
       field['Asset Category'] AS asset_category, field['Currency'] AS currency, field['Symbol'] AS symbol,
       booked_at AS trade_ts, numbers[2] AS quantity, numbers[3] AS price, numbers[4] AS fee, numbers[5] AS basis,
       numbers[1] AS realized_pl, field['Code'] AS code,
       if(has_remarks, split_part(asset_category, '-', 1), asset_category) AS asset,
       rate, realized_pl / rate AS pl_eur
FROM validated_bookings
JOIN hyphens USING (statement_id)
WHERE is_trade AND reason IS NULL
