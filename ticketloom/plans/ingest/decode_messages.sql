SELECT msg_partition, msg_offset, ticket_id, customer_id, created_at, request, request_type, priority
FROM message_facts
