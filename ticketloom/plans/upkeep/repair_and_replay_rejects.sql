WITH tidied AS (
    SELECT translate(trim(COLUMNS('^(ticket_id|customer_id|request_type|priority)$'), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS '\1',
           created_at, request, reject_reason AS first_reason
    FROM ticket_facts
    WHERE reject_reason IS NOT NULL),
repaired AS (
    SELECT * REPLACE (regexp_replace(ticket_id, '^([0-9A-F]{8})$', 'TCK-\1') AS ticket_id,
                      regexp_replace(customer_id, '^([0-9]+)$', 'CUST-\1') AS customer_id)
    FROM tidied)
SELECT ticket_id, customer_id, created_at, request, request_type, priority, first_reason,
       CASE WHEN first_reason = 'missing_field' THEN 'missing_field'
            WHEN NOT starts_with(ticket_id, 'TCK-') THEN 'bad_ticket_id'
            WHEN NOT starts_with(customer_id, 'CUST-') THEN 'bad_customer_id'
            WHEN request_type NOT IN ('TECHNICAL', 'BILLING', 'BUG', 'FEATURE_REQUEST', 'GENERAL')
                THEN 'unknown_request_type'
            WHEN priority NOT IN ('LOW', 'MEDIUM', 'HIGH', 'URGENT') THEN 'unknown_priority'
            WHEN request = '' THEN 'empty_request' END AS final_reason,
       CASE WHEN final_reason IS NULL THEN
           CASE request_type WHEN 'TECHNICAL' THEN 'TechSupport_Tier2' WHEN 'BILLING' THEN 'Finance_Ops'
                             WHEN 'BUG' THEN 'DevOps_Squad' WHEN 'FEATURE_REQUEST' THEN 'Product_Team'
                             ELSE 'Helpdesk_Tier1' END END AS support_team,
       CASE WHEN final_reason IS NULL THEN
           CASE priority WHEN 'URGENT' THEN 2 WHEN 'HIGH' THEN 6 WHEN 'MEDIUM' THEN 24
                         ELSE 48 END END AS sla_hours
FROM repaired
