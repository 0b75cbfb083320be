SELECT ticket_id, count(*) AS n_messages,
       count(*) FILTER (msg_key IS NULL) AS n_unkeyed,
       count(*) FILTER (msg_key <> encode(ticket_id)) AS n_miskeyed,
       count(DISTINCT msg_partition) AS n_partitions
FROM message_payloads
WHERE ticket_id <> ''
GROUP BY ticket_id
HAVING n_unkeyed > 0 OR n_miskeyed > 0 OR n_partitions > 1
