-- Contracts whose opening legs imply another size than their class assumes.
WITH legs AS (
    SELECT *, price::DOUBLE * quantity::DOUBLE AS worth,
           ';' || code || ';' LIKE '%;O;%' AND ';' || code || ';' NOT LIKE '%;C;%'
               AND basis + fee + worth IS NOT NULL AS is_telling
    FROM trade_legs_in_eur
    JOIN derivative_classes ON contains(asset_category, token)
    WHERE symbol IS NOT NULL
)
SELECT statement_id, asset_class, symbol, multiplier AS assumed,
       sum(abs(basis + fee)) FILTER (is_telling) / nullif(sum(abs(worth)) FILTER (is_telling), 0) AS implied,
       count(*) AS legs, (assumed - implied) * sum(worth / rate) FILTER (fee IS NOT NULL) AS correction_eur
FROM legs
GROUP BY statement_id, asset_class, symbol, multiplier
HAVING abs(implied - assumed) > assumed * 0.01
