-- The views and clicks of the same user between a purchase and the one before.
WITH events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM activity_events)
  WHERE rn = 1 AND user_id IS NOT NULL
), times AS (
  SELECT user_id, event_time, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
  FROM (SELECT DISTINCT user_id, event_time FROM events WHERE event_type = 'purchase')
), journeys AS (
  SELECT t.user_id, t.event_time, count(*) FILTER (s.event_type = 'view') AS views,
         count(*) FILTER (s.event_type = 'click') AS clicks, min(s.event_time) AS journey_start,
         arg_max(s.content_id, (s.event_time, s.event_id)) FILTER (s.content_id IS NOT NULL) AS last_content_id
  FROM times t JOIN events s ON s.user_id = t.user_id AND s.event_type IN ('view', 'click')
       AND s.event_time <= t.event_time AND (t.before IS NULL OR s.event_time > t.before)
  GROUP BY ALL
)
SELECT p.event_id, p.user_id, p.event_time, p.amount, coalesce(views, 0) AS views, coalesce(clicks, 0) AS clicks,
       journey_start, last_content_id
FROM events p LEFT JOIN journeys j ON j.user_id = p.user_id AND j.event_time = p.event_time
WHERE p.event_type = 'purchase'
