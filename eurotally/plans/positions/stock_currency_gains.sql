-- Matched stock gains, split into the effects of price and of exchange rate.
WITH pairs AS (
    SELECT g.currency, gain_eur, proceeds_eur * s.rate - cost_eur * b.rate AS native_gain,
           if(b.step > s.step, b.statement_id, s.statement_id) AS statement_id,
           if(b.step > s.step, b.rate, s.rate) AS closing_rate
    FROM fifo_stock_gains g
    JOIN account_stock_legs b ON b.statement_id = buy_statement_id AND b.line_no = buy_line_no
    JOIN account_stock_legs s ON s.statement_id = sell_statement_id AND s.line_no = sell_line_no
)
SELECT statement_id, currency, count(*) AS lots, sum(native_gain / closing_rate) AS price_gain_eur,
       sum(gain_eur - native_gain / closing_rate) AS fx_gain_eur
FROM pairs
GROUP BY ALL
