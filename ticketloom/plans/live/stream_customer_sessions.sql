WITH pauses AS (
    SELECT *, created_time > lag(created_time) OVER (PARTITION BY customer_id ORDER BY created_time)
                             + INTERVAL 30 MINUTE AS follows_pause
    FROM timely_messages),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY created_time) AS session
    FROM pauses)
SELECT customer_id, min(created_time) AS first_time, max(created_time) AS last_time,
       count(*) AS total_tickets, min(sla_hours) AS tightest_sla_hours
FROM numbered
GROUP BY customer_id, session
