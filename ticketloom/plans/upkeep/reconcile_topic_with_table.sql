WITH topic AS (SELECT ticket_id, customer_id, created_at, request, request_type, priority, created_date
               FROM message_facts),
stored AS (SELECT ticket_id, customer_id, created_at, request, request_type, priority, created_date
           FROM ticket_facts),
sides AS (
    SELECT *, 'both' AS side FROM (FROM topic INTERSECT FROM stored)
    UNION ALL SELECT *, 'topic' FROM (FROM topic EXCEPT FROM stored)
    UNION ALL SELECT *, 'table' FROM (FROM stored EXCEPT FROM topic))
SELECT created_date,
       count(*) FILTER (side = 'both') AS n_both,
       count(*) FILTER (side = 'topic') AS n_topic_only,
       count(*) FILTER (side = 'table') AS n_table_only
FROM sides
WHERE coalesce(ticket_id, customer_id, created_at, request, request_type, priority) IS NOT NULL
GROUP BY created_date
