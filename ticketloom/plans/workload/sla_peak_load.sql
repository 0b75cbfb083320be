-- A ticket's load is the windows of its team begun by its time, less those ended by then.
WITH begun AS (
    SELECT *, count(*) OVER (PARTITION BY support_team ORDER BY created_time) AS n_begun FROM timed_tickets),
ended AS (
    SELECT DISTINCT support_team, due_at, count(*) OVER (PARTITION BY support_team ORDER BY due_at) AS n_ended
    FROM timed_tickets),
loads AS (
    SELECT b.support_team, b.week_start, b.created_time, b.n_begun - coalesce(e.n_ended, 0) AS running
    FROM begun b ASOF LEFT JOIN ended e ON e.support_team = b.support_team AND e.due_at <= b.created_time)
SELECT support_team, week_start, count(*) AS n_rows, max(running) AS peak_load,
       first(created_time ORDER BY running DESC, created_time) AS peak_at
FROM loads
GROUP BY ALL
