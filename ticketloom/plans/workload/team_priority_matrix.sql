SELECT week_start, support_team,
       count(*) FILTER (priority = 'LOW') AS n_low,
       count(*) FILTER (priority = 'MEDIUM') AS n_medium,
       count(*) FILTER (priority = 'HIGH') AS n_high,
       count(*) FILTER (priority = 'URGENT') AS n_urgent,
       count(*) - n_low - n_medium - n_high - n_urgent AS n_other,
       count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS week_share,
       avg(sla_hours) AS mean_sla_hours
FROM timed_tickets
GROUP BY week_start, support_team
