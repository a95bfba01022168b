-- Each valid correction once, numbered per leg in order of issue.
SELECT *, (row_number() OVER issued)::INTEGER AS version, lead(issued_at) OVER issued AS superseded_at
FROM (SELECT DISTINCT * FROM trade_corrections WHERE change_type IN ('add', 'amend', 'cancel'))
WINDOW issued AS (PARTITION BY statement_id, line_no ORDER BY issued_at, correction_id)
