-- Realized results once all legs have arrived.
SELECT statement_id, currency, asset_category, count(*) AS legs, sum(realized_pl) AS realized_pl,
       sum(profit_eur) AS profit_eur, sum(loss_eur) AS loss_eur
FROM trade_legs_in_eur
GROUP BY ALL
