-- The populated cell positions of each section.
SELECT statement_id, section, (place - 1)::INTEGER AS position,
       max(cell) FILTER (line_no = header_line_no) AS field_name, count(*) FILTER (line_no > header_line_no) AS filled
FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM section_lines)
WHERE cell IS NOT NULL
GROUP BY ALL
