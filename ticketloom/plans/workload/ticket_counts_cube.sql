SELECT grouping(created_month, support_team, priority)::INTEGER AS rolled_up,
       created_month, support_team, priority,
       count(ticket_id) AS total_tickets, count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, date_trunc('month', created_time)::DATE AS created_month FROM ticket_facts)
GROUP BY CUBE (created_month, support_team, priority)
HAVING count(*) > 0
