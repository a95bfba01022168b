-- Every purchase and sale whose stretches of units overlap.
WITH stretches AS (
    SELECT *, abs(quantity) AS units,
           sum(abs(quantity)) OVER (PARTITION BY account_id, symbol, currency, quantity > 0 ORDER BY step) AS upto
    FROM account_stock_legs
), pairs AS (
    SELECT b, s, least(b.upto, s.upto) - greatest(b.upto - b.units, s.upto - s.units) AS shared
    FROM stretches b
    JOIN stretches s USING (account_id, symbol, currency)
    WHERE b.quantity > 0 AND s.quantity < 0 AND shared > 0
)
SELECT b.statement_id AS buy_statement_id, b.line_no AS buy_line_no, s.statement_id AS sell_statement_id,
       s.line_no AS sell_line_no, b.account_id, b.symbol, b.currency, shared::DECIMAL(20, 6) AS quantity,
       shared * (b.price - b.fee::DOUBLE / b.units) / b.rate AS cost_eur,
       shared * (s.price + s.fee::DOUBLE / s.units) / s.rate AS proceeds_eur,
       proceeds_eur - cost_eur AS gain_eur, (s.trade_ts::DATE - b.trade_ts::DATE)::INTEGER AS days_held
FROM pairs
