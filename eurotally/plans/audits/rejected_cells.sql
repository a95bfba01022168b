-- Every faulty cell of the rejected lines.
WITH bookings AS (
    SELECT b.*, len(l.cells) AS width, h.header, q.first_quote, q.last_quote
    FROM validated_bookings b
    JOIN line_cells l USING (statement_id, line_no)
    JOIN (
        SELECT statement_id, cells[1] AS section, arg_min(cells, line_no) AS header FROM line_cells GROUP BY ALL
    ) h USING (statement_id, section)
    LEFT JOIN (
        SELECT currency, min(rate_date) AS first_quote, max(rate_date) AS last_quote FROM fx_daily_rates GROUP BY ALL
    ) q ON q.currency = b.field['Currency']
    WHERE b.reason IS NOT NULL
), faults AS (
    SELECT *, 'missing' AS fault
    FROM (
        SELECT *, unnest(if(is_trade, ['Asset Category', 'Currency', 'Date/Time'], ['Currency', 'Date'])) AS name
        FROM bookings
    )
    WHERE field[name] IS NULL
    UNION ALL BY NAME
    SELECT *, 'number' AS fault
    FROM (
        SELECT *, unnest(numbers) AS number,
               unnest(if(is_trade, ['Realized P/L', 'Quantity', 'T. Price', 'Comm/Fee', 'Basis'], ['Amount'])) AS name
        FROM bookings
    )
    WHERE field[name] IS NOT NULL AND number IS NULL
    UNION ALL BY NAME
    SELECT *, if(booked_at IS NULL, 'date', 'rate') AS fault, if(is_trade, 'Date/Time', 'Date') AS name
    FROM bookings
    WHERE time_text IS NOT NULL AND (booked_at IS NULL OR (rate IS NULL AND first_quote IS NOT NULL))
    UNION ALL BY NAME
    SELECT *, 'rate' AS fault, 'Currency' AS name FROM bookings WHERE field['Currency'] <> 'EUR' AND first_quote IS NULL
)
SELECT statement_id, line_no, section, name AS field, list_position(header, name) - 1 AS position,
       f.field[name] AS cell, fault AS reason,
       CASE WHEN fault IN ('number', 'date') THEN 'not_a_' || fault
            WHEN fault = 'rate' AND first_quote IS NULL THEN 'never_quoted'
            WHEN fault = 'rate' THEN if(booked_at::DATE < first_quote, 'before_first_quote', 'after_last_quote')
            WHEN list_position(header, name) IS NULL THEN 'not_in_header'
            WHEN list_position(header, name) > width THEN 'line_too_short'
            ELSE 'empty_cell' END AS cause
FROM faults f
UNION ALL
SELECT statement_id, line_no, NULL, NULL, NULL, NULL, 'malformed',
       if(len(string_split(line_text, '"')) % 2 = 0, 'unpaired_quote', 'stray_quotes')
FROM line_cells
WHERE malformed
