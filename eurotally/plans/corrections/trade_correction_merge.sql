-- The legs after all corrections.
SELECT statement_id, line_no, asset_category, currency, symbol, trade_ts, quantity, price, fee, basis, realized_pl,
       code, correction_id
FROM valid_corrections
WHERE superseded_at IS NULL AND change_type <> 'cancel'
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at)
FROM distinct_legs
ANTI JOIN valid_corrections USING (statement_id, line_no)
