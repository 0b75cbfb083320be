WITH counts AS (
    SELECT week_start, term, count(*) AS n_rows
    FROM (SELECT week_start,
                 unnest(list_distinct(regexp_extract_all(lower(request), '[\p{L}\p{M}]{4,}'))) AS term
          FROM timed_tickets)
    GROUP BY ALL),
compared AS (
    SELECT c.*, coalesce(b.n_rows, 0) AS n_before, (c.n_rows + 1) / (n_before + 1) AS growth
    FROM counts c LEFT JOIN counts b ON b.term = c.term AND b.week_start = c.week_start - 7)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, term))::INTEGER AS term_rank,
       term, n_rows, n_before, growth
FROM compared
WHERE n_rows >= 5 AND n_rows > n_before AND week_start - 7 IN (SELECT week_start FROM timed_tickets)
QUALIFY term_rank <= 10
