SELECT *, n_messages / sum(n_messages) OVER (PARTITION BY arrival_date) AS day_share
FROM (SELECT msg_timestamp::DATE AS arrival_date, coalesce(reject_reason, 'valid') AS outcome,
             count(*) AS n_messages
      FROM message_facts
      GROUP BY ALL)
