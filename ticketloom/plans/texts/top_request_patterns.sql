WITH blanked AS (
    SELECT *, regexp_replace(regexp_replace(request, 'TCK-[0-9A-F]{8}', '#', 'g'), '[0-9]+', '#', 'g') AS text
    FROM ticket_facts),
counts AS (
    SELECT support_team, trim(regexp_replace(lower(text), '[ \t\r\n]+', ' ', 'g'), ' ') AS request_pattern,
           count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
    FROM blanked
    GROUP BY ALL)
SELECT support_team,
       (row_number() OVER (PARTITION BY support_team
                           ORDER BY n_rows DESC, request_pattern))::INTEGER AS pattern_rank,
       request_pattern, n_rows, n_customers
FROM counts
WHERE request_pattern <> ''
QUALIFY pattern_rank <= 20
