-- The records of the five ledger sections with the text of their fields, and the values that are readable.
WITH named AS (
    SELECT statement_id, line_no, line_text, section, section = 'Trades' AS is_trade,
           map(field_names, field_values) AS field
    FROM section_records
    JOIN line_cells USING (statement_id, line_no)
    WHERE section IN ('Trades', 'Dividends', 'Withholding Tax', '871(m) Withholding', 'Interest')
), texts AS (
    SELECT *, field[if(is_trade, 'Date/Time', 'Date')] AS time_text,
           CASE WHEN is_trade
                THEN [field['Realized P/L'], field['Quantity'], field['T. Price'], field['Comm/Fee'], field['Basis']]
                ELSE [field['Amount']] END AS number_texts
    FROM named
)
SELECT *,
       [
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
                     AND length(regexp_extract(replace(text, ',', ''), '[0-9]+')) <= 13
                THEN regexp_replace(replace(text, ',', ''), '(\.[0-9]{7})[0-9]+', '\1')::DECIMAL(20, 6) END
           FOR text IN number_texts
       ] AS numbers,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d(,? ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND NOT starts_with(time_text, '0000')
            THEN try_cast(replace(time_text, ',', '') AS TIMESTAMP) END AS booked_at
FROM texts
