WITH sent AS (
    SELECT customer_id, request, created_date, ticket_id, min(created_time) AS created_time
    FROM timed_tickets
    WHERE reject_reason IS NULL
    GROUP BY customer_id, request, created_date, ticket_id
)
SELECT ticket_id, customer_id, created_time,
       first(ticket_id) OVER same_request AS original_id,
       (epoch_us(created_time) - epoch_us(first(created_time) OVER same_request)) // 1000000 AS seconds_later
FROM sent
WINDOW same_request AS (PARTITION BY customer_id, request, created_date ORDER BY created_time, ticket_id)
QUALIFY ticket_id <> original_id
