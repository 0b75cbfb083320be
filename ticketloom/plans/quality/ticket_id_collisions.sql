SELECT ticket_id,
       count(*) AS n_rows,
       count(DISTINCT [customer_id, created_at, request, request_type, priority]) AS n_versions,
       count(DISTINCT [customer_id, created_at]) AS n_origins,
       CASE WHEN n_origins > 1 THEN 'collision' WHEN n_versions > 1 THEN 'edited'
            ELSE 'redelivered' END AS kind
FROM tickets
WHERE ticket_id IS NOT NULL
GROUP BY ticket_id
HAVING n_rows > 1
