WITH hourly AS (
    SELECT support_team, date_trunc('hour', created_time) AS hour_start,
           count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
    FROM timed_tickets
    GROUP BY ALL)
SELECT h.support_team, h.hour_start, h.n_rows, max(e.n_rows) AS baseline, h.n_customers
FROM hourly h
JOIN hourly e ON e.support_team = h.support_team AND hour(e.hour_start) = hour(h.hour_start)
             AND e.hour_start < h.hour_start AND e.hour_start >= h.hour_start - INTERVAL 7 DAY
GROUP BY h.support_team, h.hour_start, h.n_rows, h.n_customers
HAVING h.n_rows >= 5 AND h.n_rows > 2 * baseline
