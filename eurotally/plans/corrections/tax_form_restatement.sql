-- The form lines of corrected statements, before and after.
SELECT statement_id, name, coalesce(earlier.value, 0) AS old_value, coalesce(later.value, 0) AS new_value
FROM (
    SELECT DISTINCT statement_id, unnest(['Line 18', 'Line 19', 'Line 20', 'Line 22', 'Line 23']) AS name
    FROM valid_corrections
)
LEFT JOIN feed_tax_form earlier USING (statement_id, name)
LEFT JOIN corrected_tax_form later USING (statement_id, name)
