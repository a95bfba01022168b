-- Each distinct statement line, split into cells unless its quoting is malformed.
SELECT statement_id, line_no, line_text,
       NOT regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)*') AS malformed,
       CASE WHEN NOT malformed THEN [
           nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
           FOR cell IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS cells
FROM (
    SELECT DISTINCT statement_id, line_no, line_text, regexp_replace(line_text, '^\x{FEFF}', '') || ',' AS text
    FROM statement_lines
)
