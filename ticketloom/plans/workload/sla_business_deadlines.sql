-- Walks through the office days after each ticket until their hours add up to its SLA.
WITH days AS (
    SELECT *, date_trunc('day', wall_time) + to_days(unnest(range(12))::INTEGER) AS midnight
    FROM (SELECT DISTINCT created_time, sla_hours,
                 timezone('Europe/Paris', timezone('UTC', created_time)) AS wall_time
          FROM timed_tickets)),
shifts AS (
    SELECT created_time, sla_hours,
           greatest(wall_time, midnight + INTERVAL 8 HOUR) AS starts, midnight + INTERVAL 18 HOUR AS ends
    FROM days
    WHERE isodow(midnight) <= 5 AND wall_time < midnight + INTERVAL 18 HOUR),
worked AS (
    SELECT *, sum(epoch_us(ends) - epoch_us(starts)) OVER (PARTITION BY created_time, sla_hours ORDER BY ends)
              - sla_hours * 3600000000 AS spare_micros
    FROM shifts),
deadlines AS (
    SELECT created_time, sla_hours, min(starts) AS wall_start,
           min(ends - to_microseconds(spare_micros::BIGINT)) FILTER (spare_micros >= 0) AS wall_due
    FROM worked
    GROUP BY ALL)
SELECT ticket_id, created_at, sla_hours,
       timezone('UTC', timezone('Europe/Paris', wall_start)) AS clock_start,
       timezone('UTC', timezone('Europe/Paris', wall_due)) AS due_at
FROM ticket_facts LEFT JOIN deadlines USING (created_time, sla_hours)
