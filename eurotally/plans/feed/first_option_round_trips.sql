-- The first three option round trips of each statement, and the rest.
SELECT statement_id, count(*) FILTER (segment_id <= 2) AS segments,
       sum(if(segment_id <= 2, pnl_eur, 0)) AS leading_eur, sum(if(segment_id > 2, pnl_eur, 0)) AS other_eur
FROM feed_round_trips
WHERE asset_class = 'options'
GROUP BY statement_id
