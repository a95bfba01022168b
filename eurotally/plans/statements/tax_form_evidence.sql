-- Each booking of a statement with a form, once per term and form line that it feeds.
WITH labelled AS (
    SELECT *, asset = min(asset) FILTER (asset LIKE '%Stock%') OVER (PARTITION BY statement_id) AS is_stock,
           asset = min(asset) FILTER (asset LIKE '%Futures%') OVER (PARTITION BY statement_id) AS is_futures
    FROM trade_ledger_load
), option_legs AS (
    SELECT statement_id, line_no, (fee::DOUBLE - price::DOUBLE * 100 * quantity::DOUBLE) / rate AS flow,
           count(*) FILTER (regexp_matches(code, '^C($|[^\pL\pN_])')) OVER (
               PARTITION BY statement_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS segment_id
    FROM trade_ledger_load
    WHERE asset_category LIKE '%Options%'
), fed AS (
    SELECT statement_id, line_no, 'stock' AS term, NULL::BIGINT AS segment_id, pl_eur AS amount_eur,
           unnest([19, if(pl_eur > 0, 20, 23)]) AS form_line
    FROM labelled
    WHERE is_stock
    UNION ALL
    SELECT statement_id, line_no, 'futures', NULL, pl_eur, unnest([19, 22])
    FROM labelled
    WHERE is_futures AND pl_eur < 0 AND statement_id IN (SELECT statement_id FROM option_legs)
    UNION ALL
    SELECT statement_id, line_no, 'options', segment_id, flow,
           unnest([if(symbol LIKE '%FRE%' OR symbol LIKE '%SAP%', 18, 19), if(pnl_eur < -0.00000001, 22, NULL)])
    FROM option_legs
    JOIN round_trip_report USING (statement_id, segment_id)
    WHERE asset_class = 'options'
    UNION ALL
    SELECT statement_id, line_no, lower(section), NULL, amount_eur, if(section = 'Interest', 18, 19)
    FROM cash_ledger_load
    WHERE (section = 'Interest' AND amount_eur > 0) OR (section = 'Dividends' AND country <> 'DE')
)
SELECT statement_id, 'Line ' || form_line AS name, term, line_no, segment_id, amount_eur, line_text
FROM fed
JOIN (SELECT DISTINCT statement_id, line_no, line_text FROM statement_lines) USING (statement_id, line_no)
WHERE form_line IS NOT NULL AND amount_eur <> 0 AND statement_id IN (SELECT statement_id FROM tax_form_terms)
