-- Hourly runs from 2026-02-10 01:00 to 2026-02-15 00:00 UTC: per roster handle
-- and hour (as_of - 1h, as_of], its latest fetch counts when the profile has
-- an id; a new video keeps its earliest counted sighting.
WITH handles AS (
  SELECT DISTINCT coalesce(nullif(regexp_extract(r.url, '@([^@?/]*)', 1), ''), r.username) AS handle FROM roster r
), fetches AS (
  SELECT p.username, p.collected_at, p.userInfo.user.id AS uid,
         CASE WHEN date_trunc('hour', p.collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' = p.collected_at THEN p.collected_at
              ELSE (date_trunc('hour', p.collected_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' END AS run_at
  FROM profile_payloads p WHERE p.username IN (SELECT handle FROM handles)
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY username, run_at ORDER BY collected_at DESC) AS rn
  FROM fetches
  WHERE run_at >= TIMESTAMPTZ '2026-02-10 01:00:00+00' AND run_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'
), counted AS (
  SELECT username, collected_at, uid FROM latest WHERE rn = 1 AND uid IS NOT NULL
), lists AS (
  SELECT DISTINCT ON (username, collected_at) username, collected_at, videos FROM video_payloads
), entries AS (
  SELECT c.username, c.collected_at, c.uid, unnest(range(1, coalesce(len(l.videos), 0) + 1)) AS position,
         unnest(l.videos) AS v
  FROM counted c JOIN lists l USING (username, collected_at)
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY v.id ORDER BY collected_at, position, username) AS rk
                 FROM entries WHERE position <= 20 AND v.id IS NOT NULL AND v.id NOT IN (SELECT id FROM video_snapshot))
  WHERE rk = 1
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
