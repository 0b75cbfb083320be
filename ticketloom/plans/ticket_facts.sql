-- Each ticket with its team, SLA, verdict and times. All times are in UTC.
SELECT *,
       CASE request_type WHEN 'TECHNICAL' THEN 'TechSupport_Tier2' WHEN 'BILLING' THEN 'Finance_Ops'
                         WHEN 'BUG' THEN 'DevOps_Squad' WHEN 'FEATURE_REQUEST' THEN 'Product_Team'
                         ELSE 'Helpdesk_Tier1' END AS support_team,
       CASE priority WHEN 'URGENT' THEN 2 WHEN 'HIGH' THEN 6 WHEN 'MEDIUM' THEN 24 ELSE 48 END AS sla_hours,
       CASE WHEN payload_fault IS NOT NULL THEN payload_fault
            WHEN ticket_id IS NULL OR customer_id IS NULL OR created_at IS NULL
              OR request IS NULL OR request_type IS NULL OR priority IS NULL THEN 'missing_field'
            WHEN NOT starts_with(ticket_id, 'TCK-') THEN 'bad_ticket_id'
            WHEN NOT starts_with(customer_id, 'CUST-') THEN 'bad_customer_id'
            WHEN request_type NOT IN ('TECHNICAL', 'BILLING', 'BUG', 'FEATURE_REQUEST', 'GENERAL')
                THEN 'unknown_request_type'
            WHEN priority NOT IN ('LOW', 'MEDIUM', 'HIGH', 'URGENT') THEN 'unknown_priority'
            WHEN request = '' THEN 'empty_request' END AS reject_reason,
       created_time::DATE AS created_date,
       date_trunc('week', created_time)::DATE AS week_start,
       created_time + to_hours(sla_hours) AS due_at
FROM (SELECT * EXCLUDE (parts),
             try_cast(parts.clock AS TIMESTAMP) - to_minutes(
                 CASE WHEN parts.zone = 'Z' THEN 0
                      ELSE try_cast(parts.zone[1:3] AS INTEGER) * 60
                         + try_cast(parts.zone[1] || parts.zone[5:6] AS INTEGER) END) AS created_time
      FROM (SELECT *, regexp_extract(created_at,
                                     '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                                     || '(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))$',
                                     ['clock', 'zone']) AS parts
            FROM source_rows))
