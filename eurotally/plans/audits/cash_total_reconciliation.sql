-- Printed cash totals against their blocks.
WITH marked AS (
    SELECT *, coalesce(field['Currency'] LIKE '%Total%' OR field['Amount'] = 'Amount', false) AS is_marker,
           min(if(is_marker, line_no, NULL)) OVER (PARTITION BY statement_id, section ORDER BY line_no DESC) AS marker
    FROM ledger_records
    WHERE NOT is_trade
)
SELECT t.statement_id, t.line_no, t.section, count(e.line_no) AS entries, t.numbers[1] AS printed,
       coalesce(sum(e.numbers[1]), 0) AS computed, coalesce(abs(printed - computed) <= 0.01, false) AS agrees
FROM marked t
LEFT JOIN marked e ON e.statement_id = t.statement_id AND e.marker = t.line_no AND NOT e.is_marker
WHERE t.field['Currency'] = 'Total'
GROUP BY t.statement_id, t.line_no, t.section, printed
