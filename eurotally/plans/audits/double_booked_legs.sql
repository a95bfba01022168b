-- Equal legs under several line numbers.
SELECT statement_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS bookings, symbol,
       currency, sum(realized_pl) - realized_pl AS excess_pl
FROM distinct_legs
GROUP BY statement_id, asset_category, currency, symbol, trade_ts, quantity, price, fee, basis, realized_pl, code
HAVING bookings > 1
