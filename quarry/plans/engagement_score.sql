-- Stored-video score: weighted likes, comments and shares per view, 0 unless views > 0.
SELECT id,
       CASE WHEN view_count > 0
            THEN (2 * CAST(like_count AS DOUBLE) + 3 * CAST(comment_count AS DOUBLE)
                  + 5 * CAST(share_count AS DOUBLE)) / CAST(view_count AS DOUBLE)
            ELSE 0.0 END AS engagement_score
FROM video_snapshot
