-- Reversals and their originals, found by walking each group with a stack.
WITH RECURSIVE entries AS (
    SELECT *, if(section = 'Dividends', amount > 0, amount < 0) AS is_original,
           dense_rank() OVER (ORDER BY statement_id, section, currency, description, abs(amount)) AS group_no,
           row_number() OVER (
               PARTITION BY statement_id, section, currency, description, abs(amount) ORDER BY cash_date, line_no
           ) AS step
    FROM distinct_entries
    WHERE section IN ('Dividends', 'Withholding Tax', '871(m) Withholding')
      AND currency IS NOT NULL AND cash_date IS NOT NULL AND description IS NOT NULL AND amount <> 0
), walk AS (
    SELECT group_no, step, []::BIGINT[] AS stack FROM entries WHERE step = 1
    UNION ALL
    SELECT group_no, step + 1, if(is_original, list_prepend(line_no, stack), stack[2:])
    FROM walk
    JOIN entries USING (group_no, step)
)
SELECT r.statement_id, r.line_no, r.section, r.amount, o.line_no AS original_line_no,
       (r.cash_date - o.cash_date)::INTEGER AS days_later
FROM entries r
JOIN walk USING (group_no, step)
LEFT JOIN entries o ON o.statement_id = r.statement_id AND o.line_no = stack[1]
WHERE NOT r.is_original
