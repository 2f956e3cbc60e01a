-- The first 20 entries of every video list, in list order.
WITH entries AS (
  SELECT username, collected_at, unnest(range(1, coalesce(len(videos), 0) + 1)) AS position,
         unnest(videos) AS v
  FROM video_payloads
)
SELECT username, collected_at, CAST(position AS INTEGER) AS position, v.id AS id
FROM entries WHERE position <= 20
