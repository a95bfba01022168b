-- The lines of each statement and ledger section, by what became of them.
WITH placed AS (
    SELECT statement_id, line_no, cells[1] AS name,
           if(name IN ('Trades', 'Dividends', 'Withholding Tax', '871(m) Withholding', 'Interest'),
              name, NULL) AS section
    FROM line_cells
)
SELECT statement_id, p.section,
       CASE WHEN x.reason IS NOT NULL THEN 'rejected'
            WHEN b.section IS NOT NULL THEN 'booked'
            WHEN name IS NULL THEN 'no_section'
            WHEN p.section IS NULL THEN 'other_section'
            WHEN r.section IS NULL THEN 'header'
            WHEN r.number_texts[1] = if(r.is_trade, 'Realized P/L', 'Amount') THEN 'repeated_header'
            WHEN r.field[if(r.is_trade, 'Header', 'Currency')] LIKE '%Total%' THEN 'total'
            ELSE 'no_amount' END AS fate,
       count(*) AS lines, min(line_no) AS first_line_no
FROM placed p
LEFT JOIN ledger_records r USING (statement_id, line_no)
LEFT JOIN validated_bookings b USING (statement_id, line_no)
LEFT JOIN rejected_lines x USING (statement_id, line_no)
GROUP BY ALL
