SELECT ticket_id, customer_id, created_at, request, request_type, priority, reject_reason
FROM ticket_facts
