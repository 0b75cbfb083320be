SELECT DISTINCT ticket_id, customer_id, created_at, request, request_type, priority, support_team, sla_hours
FROM message_facts
WHERE reject_reason IS NULL
