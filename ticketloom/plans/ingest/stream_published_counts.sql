SELECT request_type, priority, support_team, count(ticket_id) AS total_tickets
FROM ticket_facts
GROUP BY request_type, priority, support_team
