-- The round trips of the feed.
SELECT statement_id, asset_class, segment_id, arg_max(symbol, line_no) AS symbol, count(*) AS legs,
       coalesce(sum(cash_flow_eur), 0) AS pnl_eur, min(line_no) AS first_line_no,
       max(line_no) FILTER (is_close) AS close_line_no
FROM derivative_leg_ledger
GROUP BY ALL
