-- The videos table plus the first sighting of every new id among the first
-- 20 entries of each list; the user id comes from the same fetch's profile.
WITH profiles AS (
  SELECT DISTINCT ON (username, collected_at) username, collected_at, userInfo.user.id AS uid FROM profile_payloads
), entries AS (
  SELECT username, collected_at, unnest(range(1, coalesce(len(videos), 0) + 1)) AS position, unnest(videos) AS v
  FROM video_payloads
), sightings AS (
  SELECT e.*, p.uid FROM entries e LEFT JOIN profiles p USING (username, collected_at)
  WHERE e.position <= 20 AND e.v.id IS NOT NULL AND e.v.id NOT IN (SELECT id FROM video_snapshot)
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY v.id ORDER BY collected_at, position, username) AS rk
                 FROM sightings) WHERE rk = 1
), new_rows AS (
  SELECT v.id AS id, uid AS user_id, coalesce(v."desc", '') AS caption, CASE WHEN regexp_full_match(trim(v.createTime), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trunc(try_cast(trim(v.createTime) AS DECIMAL(38,6))) AS BIGINT) END AS s,
         coalesce(v.stats.diggCount, 0) AS like_count, coalesce(v.stats.commentCount, 0) AS comment_count,
         coalesce(v.stats.playCount, 0) AS view_count, coalesce(v.stats.shareCount, 0) AS share_count,
         collected_at
  FROM firsts
)
SELECT id, user_id, caption, create_time, like_count, comment_count, view_count, share_count, collected_at
FROM video_snapshot
UNION ALL
SELECT id, user_id, caption, to_timestamp(CASE WHEN abs(s) <= 253402300799 THEN s ELSE 0 END) AS create_time, like_count, comment_count, view_count, share_count, collected_at
FROM new_rows
