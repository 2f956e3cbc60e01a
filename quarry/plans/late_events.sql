-- Events whose earliest copy arrived more than an hour after the event.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM activity_events
)
SELECT event_id, event_type, event_time, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM firsts
WHERE rn = 1 AND epoch_us(received_at) - epoch_us(event_time) > CAST(3600000000 AS BIGINT)
