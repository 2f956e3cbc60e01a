-- Profiles with an id as users-table rows stamped with the fetch time.
SELECT userInfo.user.id AS id, username, userInfo.user.nickname AS display_name,
       userInfo.user.signature AS bio, userInfo.stats.followerCount AS follower_count,
       userInfo.stats.followingCount AS following_count, collected_at AS created_at, collected_at AS updated_at
FROM profile_payloads
WHERE userInfo.user.id IS NOT NULL
