SELECT decode(msg_key) AS record_key, msg_partition, msg_offset,
       ticket_id, customer_id, created_at, request, request_type, priority, support_team, sla_hours
FROM message_facts
WHERE octet_length(msg_key) > 0 AND (reject_reason IS NULL OR msg_value IS NULL)
QUALIFY row_number() OVER (PARTITION BY msg_key
                           ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
    AND msg_value IS NOT NULL
