-- Stock losses carried forward one year at a time.
WITH RECURSIVE years AS (
    SELECT account_id, tax_year, sum(pl_eur) AS net_eur,
           row_number() OVER (PARTITION BY account_id ORDER BY tax_year) AS step
    FROM trade_legs_in_eur
    JOIN statements USING (statement_id)
    WHERE asset_category LIKE '%Stock%' AND account_id IS NOT NULL AND tax_year IS NOT NULL
    GROUP BY account_id, tax_year
), walk AS (
    SELECT account_id, step, 0::DOUBLE AS carried_in_eur FROM years WHERE step = 1
    UNION ALL
    SELECT account_id, step + 1, least(carried_in_eur + net_eur, 0) FROM walk JOIN years USING (account_id, step)
)
SELECT account_id, tax_year, net_eur, carried_in_eur, greatest(carried_in_eur + net_eur, 0) AS taxable_eur,
       least(carried_in_eur + net_eur, 0) AS carried_out_eur
FROM years
JOIN walk USING (account_id, step)
