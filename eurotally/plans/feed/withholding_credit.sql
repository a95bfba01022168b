-- Withheld and creditable tax per foreign dividend payment.
WITH foreign_entries AS (
    SELECT * FROM cash_entries_in_eur WHERE symbol IS NOT NULL AND country <> 'DE'
), payments AS (
    SELECT statement_id, currency, symbol, cash_date, sum(amount_eur) AS gross_eur
    FROM foreign_entries
    WHERE section = 'Dividends'
    GROUP BY ALL
), taxes AS (
    SELECT p.statement_id, p.currency, p.symbol, p.cash_date, -sum(t.amount_eur) AS withheld
    FROM (SELECT * FROM foreign_entries WHERE section <> 'Dividends') t
    ASOF JOIN payments p
        ON p.statement_id = t.statement_id AND p.currency = t.currency AND p.symbol = t.symbol
       AND p.cash_date <= t.cash_date
    GROUP BY ALL
)
SELECT payments.*, coalesce(withheld, 0) AS withheld_eur,
       greatest(0, least(withheld_eur, 0.15 * gross_eur)) AS creditable_eur
FROM payments
LEFT JOIN taxes USING (statement_id, currency, symbol, cash_date)
