-- Forms added up per top account and tax year.
SELECT coalesce(r.root_account_id, account_id) AS root_account_id, tax_year, name, sum(value) AS value,
       count(*) AS statement_count, count(DISTINCT account_id) AS account_count
FROM tax_form
JOIN statements USING (statement_id)
LEFT JOIN account_roots r USING (account_id)
WHERE account_id IS NOT NULL AND tax_year IS NOT NULL
GROUP BY 1, 2, 3
