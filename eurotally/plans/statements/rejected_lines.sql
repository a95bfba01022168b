-- The lines that cannot be used.
SELECT statement_id, line_no, section, reason, line_text FROM validated_bookings WHERE reason IS NOT NULL
UNION ALL
SELECT statement_id, line_no, NULL, 'malformed', line_text FROM line_cells WHERE malformed
