-- Status, row counts and form of each statement's latest upload.
-- Read statement_store_upsert as statement_lines.
SELECT statement_id, file_id, coalesce(status, 'empty') AS status, coalesce(trade_rows, 0) AS trade_rows,
       coalesce(cash_rows, 0) AS cash_rows, coalesce(rejected_rows, 0) AS rejected_rows,
       line_18, line_19, line_20, line_22, line_23
FROM latest_uploads
LEFT JOIN statement_assessment USING (statement_id)
