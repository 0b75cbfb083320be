WITH rules AS (
    SELECT 'support_team' AS decides, rule_id, request_type AS matched_value, target_team AS target,
           make_timestamp(epoch_us(valid_from)) AS valid_from
    FROM routing_rules
    UNION ALL
    SELECT 'sla_hours', rule_id, priority, target_hours::VARCHAR, make_timestamp(epoch_us(valid_from))
    FROM sla_rules),
periods AS (
    SELECT *, lead(valid_from) OVER succession AS valid_until,
           last_value(target) OVER (PARTITION BY decides, matched_value, valid_from ORDER BY rule_id
                                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS winning_target
    FROM rules
    WINDOW succession AS (PARTITION BY decides, matched_value ORDER BY valid_from, rule_id))
SELECT decides, rule_id, matched_value, target, valid_from, valid_until, n_rows,
       CASE WHEN n_rows > 0 THEN 'applied'
            WHEN valid_until = valid_from AND target = winning_target THEN 'duplicate'
            WHEN valid_until = valid_from THEN 'overruled'
            ELSE 'unused' END AS status
FROM (SELECT *, (SELECT count(*) FROM timed_tickets
                 WHERE matched_value = CASE decides WHEN 'support_team' THEN request_type ELSE priority END
                   AND created_time >= valid_from
                   AND (valid_until IS NULL OR created_time < valid_until)) AS n_rows
      FROM periods)
