SELECT ticket_id, customer_id, support_team, due_at,
       min(msg_timestamp) AS first_arrival, min(msg_timestamp) > due_at AS arrived_expired
FROM message_facts
WHERE reject_reason IS NULL AND due_at <= (SELECT max(msg_timestamp) FROM message_facts)
GROUP BY ticket_id, customer_id, support_team, due_at
