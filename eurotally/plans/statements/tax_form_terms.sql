-- The amounts that the form of each sound statement is made of.
WITH sound AS (
    (SELECT statement_id FROM trade_ledger_load UNION SELECT statement_id FROM cash_ledger_load)
    EXCEPT
    SELECT statement_id FROM rejected_lines
), class_labels AS (
    SELECT statement_id, min(asset) FILTER (asset LIKE '%Stock%') AS stock,
           min(asset) FILTER (asset LIKE '%Futures%') AS futures, min(asset) FILTER (asset LIKE '%CFD%') AS cfd
    FROM trade_ledger_load
    GROUP BY ALL
), trading AS (
    SELECT statement_id,
           sum(pl_eur) FILTER (asset = stock AND pl_eur > 0) AS stock_profit,
           sum(pl_eur) FILTER (asset = stock AND pl_eur < 0) AS stock_loss,
           sum(pl_eur) FILTER (asset = futures AND pl_eur < 0) AS futures_loss,
           sum(pl_eur) FILTER (asset = cfd AND pl_eur > 0) AS cfd_profit,
           sum(pl_eur) FILTER (asset = cfd AND pl_eur < 0) AS cfd_loss
    FROM trade_ledger_load
    JOIN class_labels USING (statement_id)
    GROUP BY ALL
), options AS (
    SELECT statement_id, sum(greatest(pnl_eur, 0)) AS option_profit, sum(least(pnl_eur, 0)) AS option_loss,
           sum(pnl_eur) FILTER (symbol LIKE '%FRE%' OR symbol LIKE '%SAP%') AS domestic_options
    FROM round_trip_report
    WHERE asset_class = 'options'
    GROUP BY ALL
), cash AS (
    SELECT statement_id,
           sum(amount_eur) FILTER (section = 'Interest' AND amount_eur > 0) AS interest_received,
           sum(amount_eur) FILTER (section = 'Dividends') AS dividends,
           sum(amount_eur) FILTER (section = 'Dividends' AND country = 'DE') AS domestic_dividends,
           sum(amount_eur) FILTER (section = 'Dividends' AND asset = cfd) AS cfd_dividends
    FROM cash_ledger_load
    LEFT JOIN class_labels USING (statement_id)
    GROUP BY ALL
)
SELECT statement_id, coalesce(stock_profit, 0) AS stock_profit, coalesce(stock_loss, 0) AS stock_loss,
       coalesce(futures_loss, 0) AS futures_loss, options.option_profit IS NOT NULL AS has_options,
       coalesce(option_profit, 0) AS option_profit, coalesce(option_loss, 0) AS option_loss,
       coalesce(domestic_options, 0) AS domestic_options, coalesce(interest_received, 0) AS interest_received,
       coalesce(dividends, 0) AS dividends, coalesce(domestic_dividends, 0) AS domestic_dividends,
       coalesce(cfd_profit, 0) AS cfd_profit, coalesce(cfd_loss, 0) AS cfd_loss,
       coalesce(cfd_dividends, 0) AS cfd_dividends
FROM sound
LEFT JOIN trading USING (statement_id)
LEFT JOIN options USING (statement_id)
LEFT JOIN cash USING (statement_id)
