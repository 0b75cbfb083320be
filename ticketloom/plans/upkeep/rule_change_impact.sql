SELECT support_team AS old_team, coalesce(new_team, support_team) AS new_team,
       count(*) AS n_rows,
       count(*) FILTER (new_hours < sla_hours) AS n_tighter,
       count(*) FILTER (new_hours > sla_hours) AS n_looser,
       sum(coalesce(new_hours - sla_hours, 0))::BIGINT AS hours_change
FROM (SELECT *,
             (SELECT target_team FROM routing_rules r WHERE r.request_type = t.request_type
              ORDER BY valid_from DESC, rule_id DESC LIMIT 1) AS new_team,
             (SELECT target_hours FROM sla_rules r WHERE r.priority = t.priority
              ORDER BY valid_from DESC, rule_id DESC LIMIT 1) AS new_hours
      FROM ticket_facts t)
GROUP BY 1, 2
