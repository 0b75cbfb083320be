SELECT date_trunc('week', msg_timestamp)::DATE AS arrival_week, priority,
       count(*) AS n_messages,
       count(*) FILTER (lost_share >= 0.5) AS n_half_lost,
       count(*) FILTER (lost_share = 1) AS n_all_lost,
       avg(lost_share) AS mean_lost_share
FROM (SELECT *, least(greatest((epoch_us(msg_timestamp) - epoch_us(created_time)) / (sla_hours * 3.6e9), 0), 1)
                    AS lost_share
      FROM message_facts
      WHERE reject_reason IS NULL AND created_time IS NOT NULL)
GROUP BY arrival_week, priority
