WITH contents AS (
    SELECT file_name, count(*) AS n_lines, list((line_no, line_text) ORDER BY line_no) AS content
    FROM ticket_files
    GROUP BY file_name)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS first_file, n_lines
FROM contents
QUALIFY file_name <> first_file
