-- Every version of each corrected leg.
SELECT statement_id, line_no, version, change_type, issued_at AS valid_from, superseded_at AS valid_to,
       if(change_type = 'cancel', NULL, quantity) AS quantity, if(change_type = 'cancel', NULL, price) AS price,
       if(change_type = 'cancel', NULL, fee) AS fee, if(change_type = 'cancel', NULL, realized_pl) AS realized_pl
FROM valid_corrections
UNION ALL
SELECT statement_id, line_no, 0, 'original', NULL, issued_at, l.quantity, l.price, l.fee, l.realized_pl
FROM distinct_legs l
JOIN valid_corrections USING (statement_id, line_no)
WHERE version = 1
