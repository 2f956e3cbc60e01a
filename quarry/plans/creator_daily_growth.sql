-- Differences between neighbouring known counter values, by account and day.
WITH entries AS (
  SELECT username, collected_at, unnest(videos) AS v FROM video_payloads
), since AS (
  SELECT username, min(collected_at) AS watched_since FROM video_payloads GROUP BY username
), created AS (
  SELECT username, v.id AS id, min(make_timestamp(CAST(trunc(TRY_CAST(v.createTime AS DOUBLE)) AS BIGINT) * 1000000)) AS created
  FROM entries GROUP BY ALL
), counted AS (
  SELECT username, collected_at, v.id AS id, unnest(['views', 'likes', 'comments', 'shares']) AS counter,
         unnest([v.stats.playCount, v.stats.diggCount, v.stats.commentCount, v.stats.shareCount]) AS n
  FROM entries WHERE v.id IS NOT NULL
  UNION ALL
  SELECT username, collected_at, NULL, 'followers', userInfo.stats.followerCount FROM profile_payloads
), known AS (
  SELECT username, collected_at, id, counter, max(n) AS n FROM counted WHERE n IS NOT NULL GROUP BY ALL
), moved AS (
  SELECT k.username, k.collected_at, k.counter, k.n,
         k.n - coalesce(lag(k.n) OVER (PARTITION BY k.username, k.id, k.counter ORDER BY k.collected_at),
                        CASE WHEN c.created > timezone('UTC', s.watched_since) THEN 0 END) AS gain
  FROM known k LEFT JOIN created c ON c.username = k.username AND c.id = k.id LEFT JOIN since s ON s.username = k.username
), days AS (
  SELECT username, CAST(timezone('UTC', collected_at) AS DATE) AS day FROM profile_payloads
  UNION SELECT username, CAST(timezone('UTC', collected_at) AS DATE) FROM video_payloads
)
SELECT d.username, d.day, arg_max(m.n, m.collected_at) FILTER (counter = 'followers') AS followers,
       CAST(sum(gain) FILTER (counter = 'followers') AS BIGINT) AS followers_gain,
       CAST(sum(gain) FILTER (counter = 'views') AS BIGINT) AS views_gain, CAST(sum(gain) FILTER (counter = 'likes') AS BIGINT) AS likes_gain,
       CAST(sum(gain) FILTER (counter = 'comments') AS BIGINT) AS comments_gain, CAST(sum(gain) FILTER (counter = 'shares') AS BIGINT) AS shares_gain
FROM days d LEFT JOIN moved m ON m.username = d.username AND CAST(timezone('UTC', m.collected_at) AS DATE) = d.day
GROUP BY d.username, d.day
