SELECT msg_partition, count(*) AS n_messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       min(msg_timestamp) AS first_arrival, max(msg_timestamp) AS last_arrival,
       coalesce(sum(payload_size), 0)::BIGINT AS payload_bytes,
       count(*) - count(msg_key) AS n_null_keys,
       count(*) / avg(count(*)) OVER () AS load_ratio
FROM message_payloads
GROUP BY msg_partition
