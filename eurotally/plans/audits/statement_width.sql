-- The widest line of each statement.
SELECT statement_id, count(*) AS line_count, max(cells)::INTEGER AS width,
       first(line_no ORDER BY cells DESC, line_no) AS widest_line_no
FROM (
    SELECT DISTINCT statement_id, line_no, len(string_split(coalesce(line_text, ''), ',')) AS cells
    FROM statement_lines
)
GROUP BY statement_id
