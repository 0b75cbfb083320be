-- The six ticket fields of each strict-JSON payload, and what is wrong with a payload that has none.
SELECT *,
       object ->> 'ticket_id' AS ticket_id,
       object ->> 'customer_id' AS customer_id,
       object ->> 'created_at' AS created_at,
       object ->> 'request' AS request,
       object ->> 'request_type' AS request_type,
       object ->> 'priority' AS priority,
       CASE WHEN coalesce(payload_size, 0) = 0 THEN 'empty_payload'
            WHEN object IS NULL THEN 'malformed_json' END AS payload_fault
FROM (SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
      FROM source_rows)
