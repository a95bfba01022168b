-- Realized results in detail and in summary, each with totals.
WITH placed AS (
    SELECT 'detail' AS report, false AS is_total, * FROM trade_ledger_load
    UNION ALL
    SELECT 'summary', false, * REPLACE ('All' AS currency) FROM trade_ledger_load
    UNION ALL
    SELECT unnest(['detail', 'summary']), true, * REPLACE ('Sum' AS currency, 'Sum' AS asset) FROM trade_ledger_load
)
SELECT statement_id, report, is_total, currency, asset, sum(realized_pl) AS realized_pl, sum(pl_eur) AS pl_eur,
       sum(greatest(pl_eur, 0)) AS profit_eur, sum(least(pl_eur, 0)) AS loss_eur
FROM placed
GROUP BY ALL
