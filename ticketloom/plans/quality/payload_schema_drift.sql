WITH members AS (
    SELECT msg_timestamp, field_name,
           json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS parsed_type
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM message_payloads))
SELECT field_name,
       CASE WHEN parsed_type = 'VARCHAR' THEN 'string'
            WHEN parsed_type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(parsed_type)
            ELSE 'number' END AS json_type,
       count(*) AS n_messages, min(msg_timestamp) AS first_arrival, max(msg_timestamp) AS last_arrival,
       bool_and(parsed_type = 'VARCHAR' AND field_name IN
                ('ticket_id', 'customer_id', 'created_at', 'request', 'request_type', 'priority')) AS expected
FROM members
GROUP BY 1, 2
