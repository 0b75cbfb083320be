SELECT msg_partition,
       lag(msg_offset) OVER by_offset + 1 AS gap_first,
       msg_offset - 1 AS gap_last,
       msg_offset - lag(msg_offset) OVER by_offset - 1 AS n_missing,
       lag(msg_timestamp) OVER by_offset AS arrival_before,
       msg_timestamp AS arrival_after
FROM message_payloads
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
