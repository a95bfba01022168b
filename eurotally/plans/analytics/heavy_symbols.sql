-- The symbols with at least one percent of a year's legs.
SELECT year(trade_ts)::INTEGER AS year, symbol, (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_legs,
       count(*) AS legs
FROM distinct_legs
WHERE symbol IS NOT NULL AND trade_ts IS NOT NULL
GROUP BY year, symbol
QUALIFY legs * 100 >= year_legs
