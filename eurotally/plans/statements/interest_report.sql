-- Interest received and paid per currency, with totals.
SELECT statement_id, grouping(c.currency) = 1 AS is_total, coalesce(c.currency, 'Sum') AS currency,
       sum(greatest(amount, 0)) AS received, sum(least(amount, 0)) AS paid,
       sum(greatest(amount_eur, 0)) AS received_eur, sum(least(amount_eur, 0)) AS paid_eur
FROM cash_ledger_load c
WHERE section = 'Interest'
GROUP BY GROUPING SETS ((statement_id, c.currency), (statement_id))
