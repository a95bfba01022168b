-- Losses from bought options that expired.
SELECT statement_id, count(*) AS legs, sum(abs(quantity)) AS contracts, sum(pl_eur) AS loss_eur
FROM trade_legs_in_eur
WHERE asset_category LIKE '%Options%' AND ';' || code || ';' LIKE '%;Ep;%' AND quantity < 0 AND realized_pl < 0
GROUP BY statement_id
