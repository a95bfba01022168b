-- The currency effect on cost basis, with totals.
WITH assets AS (
    SELECT statement_id, asset, min(line_no) AS asset_line, avg(1 / rate) AS avg_rate
    FROM trade_ledger_load
    GROUP BY ALL
), cells AS (
    SELECT statement_id, asset, currency, min(line_no) AS currency_line,
           sum(round_even(coalesce(basis, 0)::DOUBLE / rate * 100, 0)::DECIMAL(30, 0) * 0.01) AS fx_pl_eur,
           sum(round_even(coalesce(basis, 0)::DOUBLE * 100, 0)::DECIMAL(30, 0) * 0.01) AS open_position
    FROM trade_ledger_load
    GROUP BY ALL
), details AS (
    SELECT statement_id, row_number() OVER (PARTITION BY statement_id ORDER BY asset_line, currency_line) - 1 AS row_no,
           false AS is_total, asset, currency, avg_rate, fx_pl_eur, open_position,
           fx_pl_eur - open_position AS fx_pl_adj_eur
    FROM cells
    JOIN assets USING (statement_id, asset)
)
SELECT * FROM details
UNION ALL
SELECT statement_id, count(*), true, 'Column_Total', 'Column_Total', sum(avg_rate), sum(fx_pl_eur),
       sum(open_position), sum(fx_pl_adj_eur)
FROM details
GROUP BY statement_id
