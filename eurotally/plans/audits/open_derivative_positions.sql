-- Derivative positions that don't net to zero.
SELECT statement_id, asset_category, symbol, sum(quantity) AS open_quantity, count(*) AS legs,
       max(trade_ts) AS last_trade_ts
FROM distinct_legs
WHERE regexp_matches(asset_category, 'Futures|Options|CFD') AND symbol IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
HAVING open_quantity <> 0
