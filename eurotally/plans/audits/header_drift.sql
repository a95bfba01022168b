-- Later headers that differ from the first.
SELECT statement_id, line_no, section, header_line_no,
       [
           (place - 1)::INTEGER FOR place IN range(1, greatest(len(cells), len(header)) + 1)
           IF cells[place] IS DISTINCT FROM header[place]
       ] AS positions,
       list_sort([
           name FOR name IN list_distinct(cells) IF list_position(cells, name) <> list_position(header, name)
       ]) AS moved_fields
FROM section_lines
WHERE line_no > header_line_no AND cells[2] = 'Header' AND len(positions) > 0
