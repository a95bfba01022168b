-- How each stored ledger of a statement differs between the earlier and the revised rates.
SELECT ledger, statement_id,
       count(*) FILTER (earlier.state IS NULL) AS added,
       count(*) FILTER (later.state IS NULL) AS removed,
       count(*) FILTER (earlier.state <> later.state) AS changed,
       sum(coalesce(later.eur, 0) - coalesce(earlier.eur, 0)) AS change_eur
FROM stored_ledger_rows earlier
FULL JOIN revised_ledger_rows later USING (ledger, statement_id, line_no)
WHERE earlier.state IS DISTINCT FROM later.state
GROUP BY ledger, statement_id
