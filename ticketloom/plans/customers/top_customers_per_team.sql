SELECT support_team,
       (row_number() OVER (team ORDER BY n_tickets DESC, customer_id))::INTEGER AS customer_rank,
       customer_id, n_tickets, n_tickets / sum(n_tickets) OVER team AS team_share
FROM (SELECT support_team, customer_id, count(DISTINCT ticket_id) AS n_tickets
      FROM ticket_facts
      WHERE ticket_id IS NOT NULL AND customer_id IS NOT NULL
      GROUP BY ALL)
WINDOW team AS (PARTITION BY support_team)
QUALIFY customer_rank <= 10
