WITH volumes AS (
    SELECT customer_id, count(*) AS n_rows, count(*) FILTER (priority = 'URGENT') AS n_urgent,
           first(support_team ORDER BY team_rows DESC, support_team) AS main_team
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, support_team) AS team_rows FROM ticket_facts)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id),
instants AS (
    SELECT *, epoch_us(created_time)
              - epoch_us(lag(created_time) OVER (PARTITION BY customer_id ORDER BY created_time)) AS gap
    FROM (SELECT DISTINCT customer_id, created_time, created_date FROM timed_tickets)),
rhythms AS (
    SELECT customer_id, min(created_time) AS first_seen, max(created_time) AS last_seen,
           count(DISTINCT created_date) AS active_days, median(gap) / 1e6 AS median_gap_seconds
    FROM instants
    GROUP BY customer_id)
SELECT * REPLACE (coalesce(active_days, 0) AS active_days)
FROM volumes LEFT JOIN rhythms USING (customer_id)
