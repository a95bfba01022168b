-- The lines of each statement's latest upload.
SELECT statement_id, line_no, file_id, line_text
FROM uploaded_lines
JOIN latest_uploads USING (statement_id, file_id)
