WITH steps AS (
    SELECT lag(support_team) OVER contacts AS from_team, support_team AS to_team,
           epoch_us(created_time) - epoch_us(lag(created_time) OVER contacts) AS gap
    FROM (SELECT DISTINCT customer_id, support_team, created_time FROM timed_tickets)
    WHERE customer_id IS NOT NULL
    WINDOW contacts AS (PARTITION BY customer_id ORDER BY created_time, support_team))
SELECT from_team, to_team, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_team) AS from_share,
       avg(gap) / 3600e6 AS mean_gap_hours
FROM steps
WHERE from_team IS NOT NULL
GROUP BY from_team, to_team
