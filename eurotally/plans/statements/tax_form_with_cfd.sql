-- The five lines of the form, with CFD trades.
SELECT statement_id, name,
       value + CASE name WHEN 'Line 19' THEN cfd_profit + cfd_dividends WHEN 'Line 22' THEN cfd_loss ELSE 0 END AS value
FROM tax_form
JOIN tax_form_terms USING (statement_id)
