-- Among valid tickets, a lower priority is the same as a longer SLA.
SELECT m.msg_partition, m.msg_offset, m.ticket_id, m.customer_id, m.priority,
       e.created_time AS earlier_time, e.priority AS earlier_priority
FROM timely_messages m
JOIN timely_messages e
  ON e.customer_id = m.customer_id AND e.request_type = m.request_type AND e.sla_hours > m.sla_hours
 AND e.created_time < m.created_time AND e.created_time >= m.created_time - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY m.msg_partition, m.msg_offset
                           ORDER BY e.created_time DESC, e.sla_hours) = 1
