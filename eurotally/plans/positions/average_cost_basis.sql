-- Each holding after its last leg, rolled forward one leg at a time.
WITH RECURSIVE walk AS (
    SELECT account_id, symbol, currency, step, 0::DECIMAL(38, 6) AS held, 0::DECIMAL(38, 6) AS uncovered,
           0::DOUBLE AS cost_eur, 0::DOUBLE AS realized_eur
    FROM account_stock_legs
    WHERE step = 1
    UNION ALL
    SELECT account_id, symbol, currency, step + 1, held + greatest(quantity, 0) - covered,
           uncovered + greatest(-quantity, 0) - covered,
           cost_eur + if(quantity > 0, worth, -released),
           realized_eur + worth * covered / quantity - released
    FROM (
        SELECT *, (price::DOUBLE * quantity - fee) / rate AS worth, least(greatest(-quantity, 0), held) AS covered,
               if(covered > 0, cost_eur * (covered::DOUBLE / held), 0) AS released
        FROM walk
        JOIN account_stock_legs USING (account_id, symbol, currency, step)
    )
)
SELECT * EXCLUDE (step)
FROM walk
QUALIFY step = max(step) OVER (PARTITION BY account_id, symbol, currency)
