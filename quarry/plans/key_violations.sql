-- Orphan foreign keys and duplicated unique keys; NULL never violates.
SELECT 'known_courses' AS table_name, 'subject_id' AS column_name, CAST(subject_id AS VARCHAR) AS value,
       'orphan' AS violation, count(*) AS rows
FROM known_courses WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM known_subjects WHERE subject_id IS NOT NULL)
GROUP BY subject_id
UNION ALL
SELECT 'video_snapshot', 'user_id', user_id, 'orphan', count(*)
FROM video_snapshot WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM account_snapshot WHERE id IS NOT NULL)
GROUP BY user_id
UNION ALL SELECT 'known_subjects', 'subject_id', CAST(subject_id AS VARCHAR), 'duplicate', count(*) FROM known_subjects WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) > 1
UNION ALL SELECT 'known_subjects', 'subject_name', subject_name, 'duplicate', count(*) FROM known_subjects WHERE subject_name IS NOT NULL GROUP BY subject_name HAVING count(*) > 1
UNION ALL SELECT 'known_courses', 'course_id', CAST(course_id AS VARCHAR), 'duplicate', count(*) FROM known_courses WHERE course_id IS NOT NULL GROUP BY course_id HAVING count(*) > 1
UNION ALL SELECT 'known_courses', 'course_name,subject_id', course_name || '|' || CAST(subject_id AS VARCHAR), 'duplicate', count(*) FROM known_courses WHERE course_name IS NOT NULL AND subject_id IS NOT NULL GROUP BY course_name, subject_id HAVING count(*) > 1
UNION ALL SELECT 'known_packages', 'package_id', CAST(package_id AS VARCHAR), 'duplicate', count(*) FROM known_packages WHERE package_id IS NOT NULL GROUP BY package_id HAVING count(*) > 1
UNION ALL SELECT 'known_packages', 'package_name', package_name, 'duplicate', count(*) FROM known_packages WHERE package_name IS NOT NULL GROUP BY package_name HAVING count(*) > 1
UNION ALL SELECT 'account_snapshot', 'id', id, 'duplicate', count(*) FROM account_snapshot WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'account_snapshot', 'username', username, 'duplicate', count(*) FROM account_snapshot WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
UNION ALL SELECT 'video_snapshot', 'id', id, 'duplicate', count(*) FROM video_snapshot WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
