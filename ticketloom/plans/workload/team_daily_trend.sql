WITH cells AS (
    SELECT unnest(['TechSupport_Tier2', 'Finance_Ops', 'DevOps_Squad', 'Product_Team', 'Helpdesk_Tier1'])
               AS support_team, created_date
    FROM (SELECT DISTINCT created_date FROM timed_tickets)),
daily AS (
    SELECT support_team, created_date, count(created_time) AS n_rows
    FROM cells LEFT JOIN timed_tickets USING (support_team, created_date)
    GROUP BY ALL)
SELECT d.support_team, d.created_date, d.n_rows,
       sum(e.n_rows)::BIGINT AS running_rows,
       sum(e.n_rows) FILTER (e.created_date > d.created_date - 7) / 7 AS mean_7d,
       d.n_rows / nullif(sum(e.n_rows) FILTER (e.created_date = d.created_date - 7), 0) - 1 AS week_change
FROM daily d JOIN daily e ON e.support_team = d.support_team AND e.created_date <= d.created_date
GROUP BY d.support_team, d.created_date, d.n_rows
