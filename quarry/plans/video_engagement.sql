-- Videos of known authors with the author's username and the guarded score.
SELECT v.id, v.user_id, v.caption, v.create_time, v.like_count, v.comment_count, v.view_count,
       v.share_count, v.collected_at, a.username,
       CASE WHEN v.view_count > 0
            THEN (2 * CAST(v.like_count AS DOUBLE) + 3 * CAST(v.comment_count AS DOUBLE)
                  + 5 * CAST(v.share_count AS DOUBLE)) / CAST(v.view_count AS DOUBLE)
            ELSE 0.0 END AS engagement_score
FROM video_snapshot v JOIN account_snapshot a ON v.user_id = a.id
