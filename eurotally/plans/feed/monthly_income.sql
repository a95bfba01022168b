-- Income in each month of a statement's tax year.
WITH months AS (
    SELECT statement_id, unnest(range(1, 13))::INTEGER AS month, tax_year
    FROM statements
    WHERE tax_year IS NOT NULL AND statement_id IN (SELECT statement_id FROM feed_income)
)
SELECT m.*, sum(if(kind = 'trades', eur, 0)) AS trades_eur, sum(if(kind = 'dividends', eur, 0)) AS dividends_eur,
       sum(if(kind = 'withholding', eur, 0)) AS withholding_eur, sum(if(kind = 'interest', eur, 0)) AS interest_eur,
       sum(coalesce(sum(eur), 0)) OVER (PARTITION BY m.statement_id ORDER BY month) AS year_to_date_eur
FROM months m
LEFT JOIN feed_income i ON i.statement_id = m.statement_id AND year(day) = tax_year AND month(day) = month
GROUP BY m.statement_id, month, tax_year
