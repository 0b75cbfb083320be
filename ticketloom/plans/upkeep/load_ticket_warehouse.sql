WITH facts AS (
    SELECT DISTINCT ticket_id, customer_id, created_at, request, request_type, priority, support_team, sla_hours,
                    created_date, CASE WHEN created_time < TIMESTAMP '2026-04-01' THEN 1 ELSE 2 END AS run_no
    FROM ticket_facts WHERE reject_reason IS NULL
), first_runs AS (
    SELECT *, min(run_no) OVER (PARTITION BY customer_id) AS customer_run_no,
           min(run_no) OVER (PARTITION BY request_type, priority) AS category_run_no,
           min(run_no) OVER (PARTITION BY created_date) AS date_run_no
    FROM facts
)
SELECT ticket_id, customer_id, created_at, request, request_type, priority, support_team, sla_hours, created_date,
       dense_rank() OVER (ORDER BY customer_run_no, customer_id) AS customer_key,
       dense_rank() OVER (ORDER BY category_run_no, request_type, priority) AS category_key,
       dense_rank() OVER (ORDER BY date_run_no, created_date NULLS FIRST) AS date_key, run_no, customer_run_no
FROM first_runs
