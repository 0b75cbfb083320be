SELECT support_team,
       time_bucket(INTERVAL 15 MINUTE, created_time) - to_minutes(minutes_back) AS window_start,
       count(*) AS total_tickets,
       count(*) FILTER (priority = 'URGENT') AS n_urgent,
       count(DISTINCT customer_id) FILTER (priority = 'URGENT') AS n_customers
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM timely_messages)
GROUP BY 1, 2
HAVING n_urgent >= 3 AND n_urgent * 5 >= total_tickets * 2
