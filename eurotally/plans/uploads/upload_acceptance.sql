-- Whether each uploaded file meets the requirements.
WITH unmarked AS (
    SELECT file_id, line_no, regexp_replace(line_text, '^\x{FEFF}', '') || ',' AS text FROM uploaded_lines
), file_cells AS (
    SELECT file_id, line_no, NOT regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)*') AS malformed,
           CASE WHEN NOT malformed THEN [
               nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS cells, cells[1] AS section
    FROM unmarked
), headers AS (
    SELECT file_id, section, min(line_no) AS header_line_no, arg_min(cells, line_no) AS header
    FROM file_cells
    WHERE section IS NOT NULL
    GROUP BY ALL
), needs AS (
    SELECT file_id, section, header, unnest(CASE section
        WHEN 'Trades' THEN ['Header', 'Asset Category', 'Currency', 'Symbol', 'Date/Time', 'Quantity', 'T. Price',
                            'Comm/Fee', 'Basis', 'Realized P/L', 'Code']
        WHEN 'Interest' THEN ['Currency', 'Date', 'Amount']
        ELSE ['Currency', 'Date', 'Description', 'Amount'] END) AS field
    FROM headers
    WHERE section IN ('Trades', 'Dividends', 'Withholding Tax', '871(m) Withholding', 'Interest')
), gaps AS (
    SELECT file_id,
           coalesce(list_sort(list(section || ':' || field) FILTER (NOT list_contains(header, field))), []) AS lacking
    FROM needs
    GROUP BY file_id
), periods AS (
    SELECT file_id,
           regexp_extract(first(cells[list_position(header, 'Field Value')] ORDER BY line_no), '\d{4}$') AS digits
    FROM file_cells
    JOIN headers USING (file_id, section)
    WHERE section = 'Statement' AND line_no > header_line_no AND cells[list_position(header, 'Field Name')] = 'Period'
    GROUP BY file_id
), quoting AS (
    SELECT file_id, bool_or(malformed) AS malformed FROM file_cells GROUP BY file_id
)
SELECT file_id, statement_id, try_cast(digits AS INTEGER) AS period_year, coalesce(lacking, []) AS missing_fields,
       CASE WHEN malformed IS NULL THEN 'empty'
            WHEN lacking IS NULL THEN 'unsupported'
            WHEN len(lacking) > 0 THEN 'missing_fields'
            WHEN malformed THEN 'malformed'
            WHEN period_year IS NULL THEN 'no_period'
            WHEN period_year > 2020 THEN 'too_recent'
            ELSE 'accepted' END AS status
FROM statement_files
LEFT JOIN quoting USING (file_id)
LEFT JOIN gaps USING (file_id)
LEFT JOIN periods USING (file_id)
