WITH winners AS (
    SELECT ticket_id, customer_id, created_at, request, request_type, priority
    FROM line_facts
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, customer_id, created_at
                               ORDER BY file_name DESC, line_no DESC) = 1)
SELECT ticket_id, customer_id, created_at,
       coalesce(w.request, t.request) AS request,
       coalesce(w.request_type, t.request_type) AS request_type,
       coalesce(w.priority, t.priority) AS priority,
       CASE WHEN t.stored IS NULL THEN 'inserted'
            WHEN w.request IS NULL THEN 'kept'
            WHEN w.request = t.request AND w.request_type = t.request_type AND w.priority = t.priority
                THEN 'kept'
            ELSE 'updated' END AS merge_action
FROM (SELECT *, true AS stored FROM tickets) t
FULL JOIN winners w USING (ticket_id, customer_id, created_at)
