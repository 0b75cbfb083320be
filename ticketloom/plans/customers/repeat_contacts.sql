WITH contacts AS (
    SELECT *, created_time - INTERVAL 168 HOUR <= lag(created_time) OVER (
                  PARTITION BY customer_id, support_team ORDER BY created_time) AS is_repeat
    FROM (SELECT DISTINCT customer_id, support_team, created_time, week_start FROM timed_tickets)
    WHERE customer_id IS NOT NULL)
SELECT support_team, week_start, count(*) AS n_contacts, count(*) FILTER (is_repeat) AS n_repeats,
       n_repeats / n_contacts AS repeat_rate,
       count(DISTINCT customer_id) FILTER (is_repeat) AS n_repeat_customers
FROM contacts
GROUP BY support_team, week_start
