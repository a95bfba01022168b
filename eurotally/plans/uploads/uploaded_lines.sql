-- The non-empty lines of every uploaded file.
SELECT *
FROM (
    SELECT file_id, statement_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
    FROM (SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
          FROM statement_files)
)
WHERE line_text <> ''
