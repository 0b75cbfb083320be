WITH cells AS (
    SELECT 'request_type' AS field_name, request_type AS raw_value, customer_id,
           ['TECHNICAL', 'BILLING', 'BUG', 'FEATURE_REQUEST', 'GENERAL'] AS known
    FROM tickets
    UNION ALL
    SELECT 'priority', priority, customer_id, ['LOW', 'MEDIUM', 'HIGH', 'URGENT'] FROM tickets),
tidied AS (
    SELECT *, translate(trim(raw_value, ' '),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM cells)
SELECT field_name, raw_value, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       max(tidy) FILTER (list_contains(known, tidy)) AS meant_value,
       coalesce(meant_value NOT IN ('GENERAL', 'LOW'), false) AS harmed
FROM tidied
WHERE raw_value IS NULL OR NOT list_contains(known, raw_value)
GROUP BY field_name, raw_value
