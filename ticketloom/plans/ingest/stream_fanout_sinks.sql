SELECT unnest(['json', 'parquet']) AS sink, support_team, sla_hours,
       count(*) AS n_rows, count(ticket_id) AS total_tickets
FROM message_facts
GROUP BY support_team, sla_hours
