SELECT support_team,
       row_number() OVER (PARTITION BY support_team
                          ORDER BY due_at, sla_hours, ticket_id, customer_id) AS queue_position,
       ticket_id, customer_id, sla_hours, due_at,
       (epoch_us(due_at) - epoch_us(TIMESTAMP '2026-04-15 12:00:00')) // 60000000 AS minutes_left
FROM (SELECT DISTINCT support_team, ticket_id, customer_id, sla_hours, due_at
      FROM ticket_facts
      WHERE reject_reason IS NULL
        AND created_time <= TIMESTAMP '2026-04-15 12:00:00' AND due_at > TIMESTAMP '2026-04-15 12:00:00')
