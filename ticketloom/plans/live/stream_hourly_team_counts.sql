SELECT support_team,
       date_trunc('hour', created_time) AS window_start,
       date_trunc('hour', created_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_tickets,
       count(*) FILTER (priority = 'URGENT') AS n_urgent
FROM timely_messages
GROUP BY ALL
