-- Open positions once all legs and corrections have arrived.
SELECT statement_id, asset_category, symbol, sum(quantity) AS open_quantity, count(*) AS legs
FROM trade_correction_merge
WHERE asset_category IS NOT NULL AND symbol IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
HAVING open_quantity <> 0
