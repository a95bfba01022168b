-- Each payment with the tax of the following ten days, once all entries have arrived.
WITH entries AS (
    SELECT *, split_part(replace(description, ' ', ''), '(', 1) AS symbol
    FROM distinct_entries
    WHERE currency IS NOT NULL AND cash_date IS NOT NULL AND description IS NOT NULL AND amount IS NOT NULL
), payments AS (
    SELECT statement_id, currency, symbol, cash_date, sum(amount) AS gross
    FROM entries
    WHERE section = 'Dividends'
    GROUP BY ALL
)
SELECT p.*, count(t.amount) AS tax_entries, coalesce(sum(t.amount), 0) AS tax
FROM payments p
LEFT JOIN entries t
    ON t.statement_id = p.statement_id AND t.currency = p.currency AND t.symbol = p.symbol
   AND t.section IN ('Withholding Tax', '871(m) Withholding') AND t.cash_date BETWEEN p.cash_date AND p.cash_date + 10
GROUP BY ALL
