SELECT msg_partition, msg_offset, ticket_id, reject_reason,
       CASE WHEN reject_reason IS NULL THEN support_team END AS support_team,
       CASE WHEN reject_reason IS NULL THEN sla_hours END AS sla_hours
FROM message_facts
