-- The five best and five worst symbols of each statement.
WITH totals AS (
    SELECT statement_id, symbol, count(*) AS legs, sum(pl_eur) AS pl_eur, round(abs(sum(pl_eur)), 8) AS size
    FROM trade_legs_in_eur
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT statement_id, if(pl_eur > 0, 'gain', 'loss') AS side,
       (row_number() OVER (PARTITION BY statement_id, side ORDER BY size DESC, symbol))::INTEGER AS place,
       symbol, legs, pl_eur
FROM totals
WHERE size >= 0.01
QUALIFY place <= 5
