SELECT count(*) AS n_rows, count(ticket_id) AS n_tickets, count(DISTINCT ticket_id) AS n_distinct_ids,
       n_tickets = n_distinct_ids AS all_unique
FROM tickets
