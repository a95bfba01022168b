-- What all matches leave of each stock leg.
WITH used AS (
    SELECT unnest([buy_statement_id, sell_statement_id]) AS statement_id,
           unnest([buy_line_no, sell_line_no]) AS line_no, unnest([quantity, -quantity]) AS units
    FROM fifo_stock_gains
)
SELECT statement_id, line_no, account_id, symbol, currency, trade_ts,
       (quantity - coalesce(matched, 0))::DECIMAL(20, 6) AS open_quantity,
       open_quantity * (price - fee::DOUBLE / quantity) / rate AS cost_eur
FROM account_stock_legs
LEFT JOIN (SELECT statement_id, line_no, sum(units) AS matched FROM used GROUP BY ALL) USING (statement_id, line_no)
WHERE open_quantity <> 0
