WITH copies AS (
    SELECT epoch_us(msg_timestamp) - epoch_us(min(msg_timestamp) OVER arrivals) AS delay_micros
    FROM message_facts
    WHERE reject_reason IS NULL
    WINDOW arrivals AS (PARTITION BY ticket_id, customer_id, created_at, request, request_type, priority
                        ORDER BY msg_timestamp)
    QUALIFY row_number() OVER arrivals > 1)
SELECT *, n_beyond / nullif(n_copies, 0) AS beyond_share
FROM (SELECT memory_minutes,
             (SELECT count(*) FROM copies) AS n_copies,
             (SELECT count(*) FROM copies WHERE delay_micros > memory_minutes * 60000000::BIGINT) AS n_beyond
      FROM (SELECT unnest([1, 10, 60, 1440, 10080]) AS memory_minutes))
