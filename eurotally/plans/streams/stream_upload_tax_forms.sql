-- The forms of the latest uploads that are sound.
SELECT statement_id, unnest(['Line 18', 'Line 19', 'Line 20', 'Line 22', 'Line 23']) AS name, file_id,
       unnest([line_18, line_19, line_20, line_22, line_23]) AS value
FROM annual_tax_run
WHERE status = 'ok'
