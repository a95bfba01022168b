-- Currencies against kinds of income.
WITH cells AS (
    SELECT statement_id, false AS is_total, currency, sum(eur) FILTER (kind = 'trades') AS trades,
           sum(eur) FILTER (kind = 'dividends') AS dividends, sum(eur) FILTER (kind = 'withholding') AS withholding,
           sum(eur) FILTER (kind = 'interest') AS interest, sum(eur) AS row_sum
    FROM feed_income
    GROUP BY ALL
)
SELECT * FROM cells
UNION ALL
SELECT statement_id, true, 'Sum', coalesce(sum(trades), 0), coalesce(sum(dividends), 0),
       coalesce(sum(withholding), 0), coalesce(sum(interest), 0), sum(row_sum)
FROM cells
GROUP BY statement_id
