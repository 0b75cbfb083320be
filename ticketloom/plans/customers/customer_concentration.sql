SELECT customer_id, total_tickets,
       row_number() OVER downwards AS customer_rank,
       (sum(total_tickets) OVER downwards)::BIGINT AS running_tickets,
       sum(total_tickets) OVER downwards / nullif(sum(total_tickets) OVER (), 0) AS running_share
FROM (SELECT customer_id, count(ticket_id) AS total_tickets
      FROM tickets
      WHERE customer_id IS NOT NULL
      GROUP BY customer_id)
WINDOW downwards AS (ORDER BY total_tickets DESC, customer_id)
