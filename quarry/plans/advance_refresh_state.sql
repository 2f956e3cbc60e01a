-- One collection run at 2026-02-15 00:00 UTC: due roster accounts, the
-- latest fetch of each due handle, and the fetches whose profile has an id.
WITH due AS (
  SELECT r.username, coalesce(nullif(regexp_extract(r.url, '@([^@?/]*)', 1), ''), r.username) AS handle, s.last_update
  FROM roster r LEFT JOIN refresh_state s USING (username)
  WHERE s.last_update IS NULL OR s.last_update <= TIMESTAMPTZ '2026-02-15 00:00:00+00' - INTERVAL 3600 SECOND
), latest AS (
  SELECT p.username, p.collected_at, p.userInfo,
         row_number() OVER (PARTITION BY p.username ORDER BY p.collected_at DESC) AS rn
  FROM profile_payloads p
  WHERE p.collected_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND p.username IN (SELECT handle FROM due)
), counted AS (
  SELECT username, collected_at, userInfo, userInfo.user.id AS uid FROM latest
  WHERE rn = 1 AND userInfo.user.id IS NOT NULL
), lists AS (
  SELECT DISTINCT ON (username, collected_at) username, collected_at, videos FROM video_payloads
), entries AS (
  SELECT c.username, c.collected_at, c.uid, unnest(range(1, coalesce(len(l.videos), 0) + 1)) AS position,
         unnest(l.videos) AS v
  FROM counted c JOIN lists l USING (username, collected_at)
), refreshed AS (
  SELECT DISTINCT d.username FROM due d WHERE d.handle IN (SELECT username FROM counted)
), new_videos AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY v.id ORDER BY collected_at, position, username) AS rk
    FROM entries
    WHERE position <= 20 AND v.id IS NOT NULL AND v.id NOT IN (SELECT id FROM video_snapshot)
  ) WHERE rk = 1
), new_rows AS (
  SELECT v.id AS id, uid AS user_id, coalesce(v."desc", '') AS caption, CASE WHEN regexp_full_match(trim(v.createTime), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trunc(try_cast(trim(v.createTime) AS DECIMAL(38,6))) AS BIGINT) END AS s,
         coalesce(v.stats.diggCount, 0) AS like_count, coalesce(v.stats.commentCount, 0) AS comment_count,
         coalesce(v.stats.playCount, 0) AS view_count, coalesce(v.stats.shareCount, 0) AS share_count,
         collected_at
  FROM new_videos
)
SELECT username, last_update FROM refresh_state WHERE username NOT IN (SELECT username FROM refreshed)
UNION ALL
SELECT username, TIMESTAMPTZ '2026-02-15 00:00:00+00' FROM refreshed
