-- Repeated and missing years of each account.
SELECT account_id, 'repeated' AS finding, tax_year::BIGINT AS first_year, tax_year::BIGINT AS last_year,
       count(*) AS statement_count
FROM statements
WHERE account_id IS NOT NULL AND tax_year IS NOT NULL
GROUP BY account_id, tax_year
HAVING statement_count > 1
UNION ALL
SELECT a.account_id, 'missing', a.tax_year + 1, min(b.tax_year) - 1, 0
FROM statements a
JOIN statements b ON b.account_id = a.account_id AND b.tax_year > a.tax_year
GROUP BY a.account_id, a.tax_year
HAVING min(b.tax_year) > a.tax_year + 1
