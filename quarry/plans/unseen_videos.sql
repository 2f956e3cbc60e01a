-- Ids among the first 20 entries of any list that the videos table lacks.
WITH entries AS (
  SELECT unnest(range(1, coalesce(len(videos), 0) + 1)) AS position, unnest(videos) AS v
  FROM video_payloads
)
SELECT DISTINCT v.id AS id FROM entries
WHERE position <= 20 AND v.id IS NOT NULL AND v.id NOT IN (SELECT id FROM video_snapshot)
