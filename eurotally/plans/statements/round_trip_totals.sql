-- Winning and losing round trips per class.
SELECT statement_id, asset_class, count(*) AS segments, sum(greatest(pnl_eur, 0)) AS profit_eur,
       sum(least(pnl_eur, 0)) AS loss_eur, sum(pnl_eur) AS pnl_eur
FROM round_trip_report
GROUP BY ALL
