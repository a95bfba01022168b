-- Long and overlapping option positions.
WITH legs AS (
    SELECT *, sum(quantity) OVER (PARTITION BY statement_id, symbol ORDER BY trade_ts, line_no) AS held
    FROM distinct_legs
    WHERE asset_category LIKE '%Options%' AND symbol IS NOT NULL AND quantity IS NOT NULL AND trade_ts IS NOT NULL
), positions AS (
    SELECT statement_id, symbol, split_part(symbol, ' ', 1) AS underlying, min(trade_ts) AS opened_ts,
           if(sum(quantity) = 0, max(trade_ts), NULL) AS closed_ts, bool_or(held > 0) AS was_long
    FROM legs
    GROUP BY ALL
)
SELECT p.*,
       count(*) FILTER (
           o.symbol <> p.symbol
           AND coalesce(o.opened_ts <= p.closed_ts, true) AND coalesce(p.opened_ts <= o.closed_ts, true)
       ) AS overlapping
FROM positions p
JOIN positions o USING (statement_id, underlying)
GROUP BY ALL
HAVING p.was_long OR overlapping > 0
