-- The lines of each section beside the section's first line, its header.
SELECT statement_id, line_no, line_text, cells[1] AS section, cells,
       first_value(line_no) OVER lines AS header_line_no, first_value(cells) OVER lines AS header
FROM line_cells
WHERE cells[1] IS NOT NULL
WINDOW lines AS (PARTITION BY statement_id, cells[1] ORDER BY line_no)
