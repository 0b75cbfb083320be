WITH lags AS (
    SELECT epoch_us(max(created_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset))
           - epoch_us(created_time) AS lag_micros
    FROM message_facts
    WHERE created_time <= msg_timestamp + INTERVAL 5 MINUTE)
SELECT *, n_late / nullif(n_messages, 0) AS late_share
FROM (SELECT wait_minutes,
             (SELECT count(*) FROM lags) AS n_messages,
             (SELECT count(*) FROM lags WHERE lag_micros > wait_minutes * 60000000::BIGINT) AS n_late
      FROM (SELECT unnest([0, 1, 10, 60, 1440]) AS wait_minutes))
