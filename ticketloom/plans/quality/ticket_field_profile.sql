WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY field_name, value) AS frequency
    FROM tickets UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (ticket_id, customer_id, created_at, request, request_type, priority)))
SELECT field_name,
       count(frequency) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT value) AS n_distinct,
       max(length(value))::INTEGER AS max_length,
       avg(length(value)) AS mean_length,
       first(value ORDER BY frequency DESC, value) AS top_value,
       nullif(max(frequency), 0) AS top_count
FROM (SELECT unnest(['ticket_id', 'customer_id', 'created_at', 'request', 'request_type', 'priority'])
          AS field_name)
LEFT JOIN cells USING (field_name)
GROUP BY field_name
