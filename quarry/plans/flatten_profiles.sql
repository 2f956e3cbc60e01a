-- Profile responses flattened; a missing level gives NULL fields.
SELECT username, collected_at, userInfo.user.id AS id, userInfo.user.nickname AS nickname,
       userInfo.user.signature AS signature, userInfo.stats.followerCount AS follower_count,
       userInfo.stats.followingCount AS following_count, userInfo.stats.heartCount AS heart_count,
       userInfo.stats.videoCount AS video_count
FROM profile_payloads
