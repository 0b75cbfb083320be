SELECT request_type, priority, support_team, count(ticket_id) AS total_tickets
FROM message_facts
GROUP BY ALL
