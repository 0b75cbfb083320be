WITH RECURSIVE raised AS (
    SELECT ticket_id, min(created_time) AS raised_at FROM timed_tickets GROUP BY ticket_id),
parents AS (
    SELECT m.ticket_id, p.ticket_id AS parent_id, c.raised_at, p.raised_at AS parent_at
    FROM (SELECT ticket_id, unnest(regexp_extract_all(request, 'TCK-[0-9A-F]{8}')) AS other
          FROM timed_tickets) m
    JOIN raised c ON c.ticket_id = m.ticket_id
    JOIN raised p ON p.ticket_id = m.other AND p.raised_at < c.raised_at
    QUALIFY row_number() OVER (PARTITION BY m.ticket_id ORDER BY p.raised_at DESC, p.ticket_id DESC) = 1),
chains AS (
    SELECT ticket_id, parent_id, parent_id AS root_id, 1 AS chain_depth, raised_at, parent_at AS root_at
    FROM parents WHERE parent_id NOT IN (SELECT ticket_id FROM parents)
    UNION ALL
    SELECT p.ticket_id, p.parent_id, c.root_id, c.chain_depth + 1, p.raised_at, c.root_at
    FROM parents p JOIN chains c ON c.ticket_id = p.parent_id)
SELECT ticket_id, parent_id, root_id, chain_depth,
       (epoch_us(raised_at) - epoch_us(root_at)) // 1000000 AS age_seconds
FROM chains
