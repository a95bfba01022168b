-- Status, row counts and form of each statement.
WITH counted AS (
    SELECT *, (SELECT count(*) FROM trade_ledger_load l WHERE l.statement_id = s.statement_id) AS trade_rows,
           (SELECT count(*) FROM cash_ledger_load l WHERE l.statement_id = s.statement_id) AS cash_rows,
           (SELECT count(*) FROM rejected_lines l WHERE l.statement_id = s.statement_id) AS rejected_rows
    FROM (SELECT DISTINCT statement_id FROM statement_lines) s
), forms AS (
    SELECT statement_id, list(value ORDER BY name) AS lines FROM tax_form GROUP BY statement_id
)
SELECT statement_id,
       CASE WHEN rejected_rows > 0 THEN 'rejected' WHEN trade_rows + cash_rows = 0 THEN 'empty' ELSE 'ok' END AS status,
       trade_rows, cash_rows, rejected_rows,
       lines[1] AS line_18, lines[2] AS line_19, lines[3] AS line_20, lines[4] AS line_22, lines[5] AS line_23
FROM counted
LEFT JOIN forms USING (statement_id)
