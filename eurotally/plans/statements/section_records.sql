-- Each record's cells under the names that its header gives them.
SELECT statement_id, line_no, section,
       [header[place] FOR place IN places] AS field_names, [cells[place] FOR place IN places] AS field_values
FROM (
    SELECT *, [
        place FOR place IN range(2, len(header) + 1)
        IF header[place] IS NOT NULL AND list_position(header[2:], header[place]) = place - 1
    ] AS places
    FROM section_lines
    WHERE line_no > header_line_no
)
