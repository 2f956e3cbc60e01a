-- Last observed counters per video and UTC hour; equal times prefer the larger play count.
WITH entries AS (
  SELECT collected_at, unnest(videos) AS v FROM video_payloads
), obs AS (
  SELECT v.id AS video_id, date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, collected_at,
         v.stats.diggCount AS like_count, v.stats.commentCount AS comment_count,
         v.stats.playCount AS view_count, v.stats.shareCount AS share_count
  FROM entries WHERE v.id IS NOT NULL AND v.stats IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, hour
                               ORDER BY collected_at DESC, view_count DESC NULLS LAST,
                                        like_count DESC NULLS LAST, comment_count DESC NULLS LAST,
                                        share_count DESC NULLS LAST) AS rn
  FROM obs
)
SELECT video_id, hour, like_count, comment_count, view_count, share_count, collected_at
FROM ranked WHERE rn = 1
