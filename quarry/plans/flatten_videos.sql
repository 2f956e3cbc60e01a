-- One row per list entry with renamed counters and defaults for missing values.
WITH entries AS (
  SELECT username, collected_at, unnest(range(1, coalesce(len(videos), 0) + 1)) AS position,
         unnest(videos) AS v
  FROM video_payloads
), secs AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(v.createTime), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trunc(try_cast(trim(v.createTime) AS DECIMAL(38,6))) AS BIGINT) END AS s
  FROM entries
)
SELECT username, collected_at, CAST(position AS INTEGER) AS position, v.id AS id,
       coalesce(v."desc", '') AS caption,
       to_timestamp(CASE WHEN abs(s) <= 253402300799 THEN s ELSE 0 END) AS create_time,
       coalesce(v.stats.diggCount, 0) AS like_count, coalesce(v.stats.commentCount, 0) AS comment_count,
       coalesce(v.stats.playCount, 0) AS view_count, coalesce(v.stats.shareCount, 0) AS share_count
FROM secs
