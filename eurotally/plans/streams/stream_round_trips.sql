-- The closed round trips once all legs have arrived.
SELECT statement_id, asset_class, close_line_no, first_line_no, legs, symbol, pnl_eur
FROM feed_round_trips
WHERE close_line_no IS NOT NULL
