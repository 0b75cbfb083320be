SELECT t.ticket_id, t.created_at, t.request_type, r.rule_id,
       coalesce(r.target_team, t.support_team) AS support_team
FROM (SELECT *, row_number() OVER () AS row_no FROM ticket_facts) t
LEFT JOIN routing_rules r
  ON r.request_type = t.request_type AND epoch_us(r.valid_from) <= epoch_us(t.created_time)
QUALIFY row_number() OVER (PARTITION BY t.row_no ORDER BY r.valid_from DESC, r.rule_id DESC) = 1
