-- Tickets whose creation time is readable.
SELECT * FROM source_rows WHERE created_time IS NOT NULL
