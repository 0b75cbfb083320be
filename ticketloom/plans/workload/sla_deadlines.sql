SELECT ticket_id, created_at, support_team, sla_hours, created_time, due_at
FROM ticket_facts
