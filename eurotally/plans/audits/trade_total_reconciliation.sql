-- Printed subtotals and totals against their legs.
WITH marked AS (
    SELECT *, field['Header'] AS kind,
           min(if(kind = 'Total', line_no, NULL)) OVER upwards AS next_total,
           min(if(kind IN ('SubTotal', 'Total'), line_no, NULL)) OVER upwards AS next_sum
    FROM ledger_records
    WHERE is_trade
    WINDOW upwards AS (PARTITION BY statement_id ORDER BY line_no DESC)
), covered AS (
    SELECT statement_id, numbers[1] AS result, unnest(list_distinct([next_total, next_sum])) AS covered_by
    FROM marked
    WHERE kind = 'Data'
)
SELECT t.statement_id, line_no, kind AS level, count(covered_by) AS legs, numbers[1] AS printed,
       coalesce(sum(result), 0) AS computed, abs(printed - computed) <= 0.01 AS agrees
FROM marked t
LEFT JOIN covered c ON c.statement_id = t.statement_id AND covered_by = line_no
WHERE kind IN ('SubTotal', 'Total')
GROUP BY t.statement_id, line_no, kind, printed
