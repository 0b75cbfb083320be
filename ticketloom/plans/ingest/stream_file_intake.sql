SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'malformed') AS n_malformed,
       count(*) FILTER (class = 'invalid') AS n_invalid,
       count(*) FILTER (class = 'valid') AS n_valid,
       min(line_no) FILTER (class IN ('malformed', 'invalid')) AS first_bad_line
FROM (SELECT *, CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
                     WHEN object IS NULL THEN 'malformed'
                     WHEN reject_reason IS NOT NULL THEN 'invalid'
                     ELSE 'valid' END AS class
      FROM line_facts)
GROUP BY file_name
