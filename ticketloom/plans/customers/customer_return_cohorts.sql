WITH members AS (
    SELECT customer_id, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM timed_tickets
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_later, cohort_size,
       count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS active_share
FROM timed_tickets JOIN members USING (customer_id)
GROUP BY 1, 2, 3
