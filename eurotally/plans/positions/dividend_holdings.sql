-- Each stock dividend beside the shares held before its day.
SELECT statement_id, line_no, account_id, symbol, cash_date, shares,
       amount::DOUBLE / nullif(shares, 0) AS amount_per_share
FROM (
    SELECT e.*, s.account_id, (
        SELECT coalesce(sum(l.quantity), 0)
        FROM distinct_legs l
        JOIN statements o USING (statement_id)
        WHERE o.account_id = s.account_id AND l.symbol = e.symbol AND l.asset_category LIKE '%Stock%'
          AND l.trade_ts::DATE < e.cash_date
    ) AS shares
    FROM cash_entries_in_eur e
    JOIN statements s USING (statement_id)
    WHERE section = 'Dividends' AND asset = 'Stocks' AND symbol IS NOT NULL AND account_id IS NOT NULL
)
