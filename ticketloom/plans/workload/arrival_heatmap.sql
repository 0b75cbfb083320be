WITH cells AS (
    SELECT unnest(['TechSupport_Tier2', 'Finance_Ops', 'DevOps_Squad', 'Product_Team', 'Helpdesk_Tier1'])
               AS support_team,
           (range // 24 + 1)::INTEGER AS iso_weekday, (range % 24)::INTEGER AS local_hour
    FROM range(168)),
placed AS (
    SELECT support_team, priority, timezone('Europe/Paris', timezone('UTC', created_time)) AS wall_time,
           isodow(wall_time)::INTEGER AS iso_weekday, hour(wall_time)::INTEGER AS local_hour
    FROM timed_tickets)
SELECT support_team, iso_weekday, local_hour,
       count(wall_time) AS n_rows, count(*) FILTER (priority = 'URGENT') AS n_urgent,
       count(wall_time) / nullif(sum(count(wall_time)) OVER (PARTITION BY support_team), 0) AS team_share
FROM cells LEFT JOIN placed USING (support_team, iso_weekday, local_hour)
GROUP BY support_team, iso_weekday, local_hour
