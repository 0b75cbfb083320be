SELECT msg_partition, msg_offset, ticket_id, customer_id, created_at, request, request_type, priority,
       support_team, sla_hours
FROM message_facts
WINDOW so_far AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY max(msg_timestamp) OVER so_far >= TIMESTAMP '2026-04-06'
    AND max(msg_timestamp) OVER so_far < TIMESTAMP '2026-04-13'
