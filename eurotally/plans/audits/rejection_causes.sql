-- The lines and statements that each kind of fault rejects, and the statements that have no other.
SELECT section, field, reason, cause, count(*) AS lines, count(DISTINCT statement_id) AS statements,
       count(DISTINCT statement_id) FILTER (WHERE causes = 1) AS sole_cause_of,
       min(statement_id) AS example_statement_id, first(line_no ORDER BY statement_id, line_no) AS example_line_no
FROM rejected_cells
JOIN (
    SELECT statement_id, count(DISTINCT [section, field, cause]) AS causes FROM rejected_cells GROUP BY ALL
) USING (statement_id)
GROUP BY ALL
