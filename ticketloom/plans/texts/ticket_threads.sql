WITH RECURSIVE ids AS (SELECT DISTINCT ticket_id FROM tickets WHERE ticket_id IS NOT NULL),
mentions AS (
    SELECT * FROM (SELECT ticket_id, unnest(regexp_extract_all(request, 'TCK-[0-9A-F]{8}')) AS other
                   FROM tickets)
    WHERE ticket_id IS NOT NULL AND other IN (FROM ids)),
links AS (SELECT ticket_id, other FROM mentions UNION SELECT other, ticket_id FROM mentions),
-- The least id of a thread has no lesser neighbour, so only such ids need to spread.
reached AS (
    SELECT ticket_id, ticket_id AS origin
    FROM ids WHERE ticket_id NOT IN (SELECT ticket_id FROM links WHERE other < ticket_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (ticket_id) WHERE other > origin)
SELECT ticket_id, min(origin) AS thread_id, count(*) OVER (PARTITION BY min(origin)) AS thread_size
FROM reached
GROUP BY ticket_id
