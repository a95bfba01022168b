-- The flat tax, with both kinds of losses carried forward one year at a time.
WITH RECURSIVE amounts AS (
    SELECT statement_id, if(asset_category LIKE '%Stock%', 'stock', 'other') AS kind, pl_eur AS eur
    FROM trade_legs_in_eur
    UNION ALL
    SELECT statement_id, 'other', amount_eur
    FROM cash_entries_in_eur
    WHERE section = 'Dividends' OR (section = 'Interest' AND amount > 0)
    UNION ALL
    SELECT statement_id, 'credit', creditable_eur FROM withholding_credit
), years AS (
    SELECT account_id, tax_year, if(account_type = 'joint', 1602, 801) AS allowance,
           sum(if(kind = 'stock', eur, 0)) AS stock_eur, sum(if(kind = 'other', eur, 0)) AS other_eur,
           sum(if(kind = 'credit', eur, 0)) AS credit,
           row_number() OVER (PARTITION BY account_id ORDER BY tax_year) AS step
    FROM amounts
    JOIN statements USING (statement_id)
    LEFT JOIN accounts USING (account_id)
    WHERE account_id IS NOT NULL AND tax_year IS NOT NULL AND account_type IS DISTINCT FROM 'company'
    GROUP BY account_id, tax_year, account_type
), walk AS (
    SELECT account_id, 0::BIGINT AS step, 0::DOUBLE AS stock_losses, 0::DOUBLE AS balance FROM years WHERE step = 1
    UNION ALL
    SELECT y.account_id, y.step, least(stock_losses + stock_eur, 0),
           least(balance, 0) + other_eur + greatest(stock_losses + stock_eur, 0)
    FROM walk w
    JOIN years y ON y.account_id = w.account_id AND y.step = w.step + 1
)
SELECT account_id, tax_year, stock_eur, other_eur, stock_losses AS stock_losses_left_eur,
       least(balance, 0) AS other_losses_left_eur, greatest(balance - allowance, 0) AS taxable_eur,
       least(credit, taxable_eur / 4) AS credited_eur, taxable_eur / 4 - credited_eur AS tax_eur,
       tax_eur * 0.055 AS surcharge_eur
FROM years
JOIN walk USING (account_id, step)
