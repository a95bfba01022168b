-- The latest upload of each statement.
SELECT statement_id, file_id
FROM statement_files
QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY uploaded_at DESC, file_id DESC) = 1
