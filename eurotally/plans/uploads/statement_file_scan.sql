-- The cells of every uploaded line.
WITH split AS (
    SELECT *, NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS malformed,
           CASE WHEN NOT malformed THEN [
               nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS padded
    FROM uploaded_lines
)
SELECT file_id, line_no, statement_id, padded[1] AS section,
       padded[:coalesce(list_max([place FOR cell, place IN padded IF cell IS NOT NULL]), 0)] AS cells, malformed
FROM split
