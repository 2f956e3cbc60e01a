-- The users table after merging the latest profile of every id.
WITH profiles AS (
  SELECT userInfo.user.id AS id, username, userInfo.user.nickname AS display_name, userInfo.user.signature AS bio,
         userInfo.stats.followerCount AS follower_count, userInfo.stats.followingCount AS following_count,
         collected_at,
         row_number() OVER (PARTITION BY userInfo.user.id ORDER BY collected_at DESC, username DESC NULLS LAST) AS rn
  FROM profile_payloads WHERE userInfo.user.id IS NOT NULL
), p AS (SELECT * FROM profiles WHERE rn = 1)
SELECT coalesce(p.id, o.id) AS id,
       CASE WHEN p.id IS NOT NULL THEN p.username ELSE o.username END AS username,
       CASE WHEN p.id IS NOT NULL THEN p.display_name ELSE o.display_name END AS display_name,
       CASE WHEN p.id IS NOT NULL THEN p.bio ELSE o.bio END AS bio,
       CASE WHEN p.id IS NOT NULL THEN p.follower_count ELSE o.follower_count END AS follower_count,
       CASE WHEN p.id IS NOT NULL THEN p.following_count ELSE o.following_count END AS following_count,
       CASE WHEN o.id IS NOT NULL THEN o.created_at ELSE p.collected_at END AS created_at,
       CASE WHEN p.id IS NOT NULL AND (o.id IS NULL
              OR o.username IS DISTINCT FROM p.username OR o.display_name IS DISTINCT FROM p.display_name
              OR o.bio IS DISTINCT FROM p.bio OR o.follower_count IS DISTINCT FROM p.follower_count
              OR o.following_count IS DISTINCT FROM p.following_count)
            THEN p.collected_at ELSE o.updated_at END AS updated_at
FROM account_snapshot o FULL OUTER JOIN p ON o.id = p.id
