-- Valid messages created within a day of their arrival.
SELECT * FROM source_rows
WHERE reject_reason IS NULL
  AND created_time BETWEEN msg_timestamp - INTERVAL 24 HOUR AND msg_timestamp + INTERVAL 24 HOUR
