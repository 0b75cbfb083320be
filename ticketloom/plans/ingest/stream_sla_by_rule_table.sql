SELECT m.msg_partition, m.msg_offset, m.ticket_id, m.priority, r.rule_id,
       coalesce(r.target_hours, m.sla_hours) AS sla_hours
FROM message_facts m
LEFT JOIN sla_rules r ON r.priority = m.priority AND epoch_us(r.valid_from) <= epoch_us(m.created_time)
QUALIFY row_number() OVER (PARTITION BY m.msg_partition, m.msg_offset
                           ORDER BY r.valid_from DESC, r.rule_id DESC) = 1
