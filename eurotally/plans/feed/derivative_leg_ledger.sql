-- Each derivative leg with its cash flow and the running values of its class.
SELECT statement_id, asset_class, line_no, symbol,
       (fee::DOUBLE - price::DOUBLE * multiplier * quantity::DOUBLE) / rate AS cash_flow_eur,
       if(cash_flow_eur IS NULL, NULL, sum(cash_flow_eur) OVER so_far) AS running_eur,
       coalesce(regexp_matches(code, '^C($|[^\pL\pN_])'), false) AS is_close,
       count(*) FILTER (is_close) OVER so_far AS closes, closes - is_close::BIGINT AS segment_id
FROM trade_legs_in_eur
JOIN derivative_classes ON contains(asset_category, token)
WINDOW so_far AS (PARTITION BY statement_id, asset_class ORDER BY line_no)
