-- One message per stored user (keyed by username) and video (keyed by id).
SELECT username AS key, 'user_data' AS msg_type, id AS data_id FROM account_snapshot
UNION ALL
SELECT id, 'video_data', id FROM video_snapshot
