-- Derivative units that were opened in one year and closed in a later one.
WITH moves AS (
    SELECT l.*, account_id, if(l.currency = 'EUR', 1, r.rate) AS rate,
           coalesce(asset_category, max(asset_category) OVER (PARTITION BY account_id, symbol)) AS category,
           coalesce(trade_ts, if(list_contains(string_split(code, ';'), 'C'),
                                 make_timestamp(tax_year, 12, 31, 23, 59, 59),
                                 make_timestamp(tax_year, 1, 1, 0, 0, 0))) AS placed_at
    FROM (SELECT *, 0 AS feed FROM trade_legs UNION SELECT *, 1 FROM carryover_legs) l
    JOIN statements USING (statement_id)
    LEFT JOIN fx_daily_rates r ON r.currency = l.currency AND rate_date = trade_ts::DATE
    WHERE symbol IS NOT NULL AND quantity <> 0 AND coalesce(regexp_matches(asset_category, 'Futures|Options|CFD'), true)
), stretches AS (
    SELECT account_id, asset_class, symbol, currency, statement_id, quantity, year(placed_at) AS placed_in,
           (placed_at, statement_id, line_no, feed) AS moment,
           (coalesce(fee, 0) - price::DOUBLE * multiplier * quantity) / rate / abs(quantity) AS unit_eur,
           sum(abs(quantity)) OVER (PARTITION BY account_id, asset_class, symbol, quantity > 0 ORDER BY moment) AS upto
    FROM moves
    JOIN derivative_classes ON contains(category, token)
    WHERE placed_at IS NOT NULL
), pairs AS (
    SELECT o, c, least(o.upto, c.upto) - greatest(o.upto - abs(o.quantity), c.upto - abs(c.quantity)) AS shared,
           o.unit_eur + c.unit_eur IS NOT NULL AS valued
    FROM stretches o
    JOIN stretches c USING (account_id, asset_class, symbol)
    WHERE sign(o.quantity) <> sign(c.quantity) AND o.placed_in < c.placed_in
)
SELECT o.account_id, o.asset_class, o.symbol, o.statement_id AS opened_in, c.statement_id AS closed_in,
       min(coalesce(o.currency, c.currency)) AS currency, sum(shared) AS quantity,
       sum(if(valued, 0, shared)) AS unvalued_quantity, sum(if(valued, shared * o.unit_eur, 0)) AS opening_eur,
       sum(if(valued, shared * c.unit_eur, 0)) AS closing_eur,
       sum(if(valued, shared * (o.unit_eur + c.unit_eur), 0)) AS gain_eur
FROM pairs
WHERE shared > 0
GROUP BY ALL
