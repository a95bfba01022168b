-- Stock legs, numbered in time order per account, symbol and currency.
SELECT l.* REPLACE (coalesce(fee, 0) AS fee), account_id,
       row_number() OVER (PARTITION BY account_id, symbol, currency ORDER BY trade_ts, statement_id, line_no) AS step
FROM trade_legs_in_eur l
JOIN statements USING (statement_id)
WHERE asset_category LIKE '%Stock%' AND symbol IS NOT NULL AND price IS NOT NULL AND quantity <> 0
  AND account_id IS NOT NULL
