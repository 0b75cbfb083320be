SELECT support_team, at_hour, count(*) AS n_open,
       count(*) FILTER (sla_hours = 2) AS n_urgent,
       count(*) FILTER (due_at <= at_hour + INTERVAL 1 HOUR) AS n_due_soon
FROM (SELECT support_team, sla_hours, created_time, due_at,
             unnest(generate_series(date_trunc('hour', created_time), due_at, INTERVAL 1 HOUR)) AS at_hour
      FROM timed_tickets)
WHERE created_time <= at_hour AND at_hour < due_at
GROUP BY ALL
