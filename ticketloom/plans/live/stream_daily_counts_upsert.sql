SELECT created_date, request_type, priority, support_team,
       count(*) AS total_tickets, max(msg_timestamp) AS last_arrival
FROM message_facts
WHERE reject_reason IS NULL AND created_time IS NOT NULL
GROUP BY ALL
