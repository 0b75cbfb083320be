WITH silences AS (
    SELECT lag(msg_timestamp) OVER (ORDER BY msg_timestamp) AS silence_start, msg_timestamp AS silence_end,
           epoch_us(silence_end) - epoch_us(silence_start) AS silence_micros
    FROM (SELECT DISTINCT msg_timestamp FROM message_payloads)),
longest AS (
    SELECT (row_number() OVER (ORDER BY silence_micros DESC, silence_start))::INTEGER AS silence_rank, *
    FROM silences
    WHERE silence_start IS NOT NULL
    QUALIFY silence_rank <= 20)
SELECT *, (SELECT count(*) FROM message_payloads
           WHERE msg_timestamp >= silence_end AND msg_timestamp < silence_end + INTERVAL 10 MINUTE) AS n_after
FROM longest
