SELECT ticket_id, customer_id, created_at, request, request_type, priority,
       coalesce((SELECT target_team FROM routing_rules r
                 WHERE r.request_type = t.request_type AND epoch_us(r.valid_from) <= t.backfilled_time
                 ORDER BY valid_from DESC, rule_id DESC LIMIT 1), support_team) AS support_team,
       coalesce((SELECT target_hours FROM sla_rules r
                 WHERE r.priority = t.priority AND epoch_us(r.valid_from) <= t.backfilled_time
                 ORDER BY valid_from DESC, rule_id DESC LIMIT 1), sla_hours) AS sla_hours,
       created_date
FROM (SELECT *, CASE WHEN created_date BETWEEN DATE '2026-03-16' AND DATE '2026-04-12'
                     THEN epoch_us(created_time) END AS backfilled_time
      FROM ticket_facts) t
