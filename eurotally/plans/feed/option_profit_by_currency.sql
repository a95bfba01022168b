-- Option profit from trades in EUR and in other currencies.
SELECT statement_id, asset, sum(if(currency = 'EUR', profit_eur, 0)) AS eur_trades_profit,
       sum(if(currency = 'EUR', 0, profit_eur)) AS other_trades_profit
FROM trade_legs_in_eur
WHERE asset LIKE '%Option%'
GROUP BY statement_id, asset
QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY asset) = 1
