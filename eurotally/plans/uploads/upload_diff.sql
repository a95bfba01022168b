-- Lines kept, added and removed by each re-upload.
WITH pairs AS (
    SELECT file_id, statement_id,
           lag(file_id) OVER (PARTITION BY statement_id ORDER BY uploaded_at, file_id) AS previous_file_id
    FROM statement_files
    QUALIFY previous_file_id IS NOT NULL
), counts AS (
    SELECT file_id, line_text, count(*) AS copies FROM uploaded_lines GROUP BY ALL
), shared AS (
    SELECT p.*, coalesce(sum(least(a.copies, coalesce(b.copies, 0))), 0)::BIGINT AS kept
    FROM pairs p
    LEFT JOIN counts a ON a.file_id = p.file_id
    LEFT JOIN counts b ON b.file_id = p.previous_file_id AND b.line_text = a.line_text
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM uploaded_lines l WHERE l.file_id = s.file_id) - kept AS added,
       (SELECT count(*) FROM uploaded_lines l WHERE l.file_id = s.previous_file_id) - kept AS removed
FROM shared s
