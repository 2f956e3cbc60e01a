{cleaned_orders}
, new_subjects AS (
  SELECT DISTINCT unnest(subject_list) AS subject_name FROM feeding
  EXCEPT SELECT subject_name FROM known_subjects
), subjects AS (
  SELECT subject_id, subject_name FROM known_subjects
  UNION ALL
  SELECT (SELECT coalesce(max(subject_id), 0) FROM known_subjects) + row_number() OVER (ORDER BY subject_name),
         subject_name FROM new_subjects
), sheet_courses AS (
  SELECT DISTINCT course_name, unnest(subject_list) AS subject_name FROM feeding WHERE course_name IS NOT NULL
), new_courses AS (
  SELECT course_name, subject_name FROM sheet_courses
  EXCEPT SELECT c.course_name, s.subject_name FROM known_courses c JOIN known_subjects s USING (subject_id)
), courses AS (
  SELECT course_id, course_name, subject_id FROM known_courses
  UNION ALL
  SELECT (SELECT coalesce(max(course_id), 0) FROM known_courses) + row_number() OVER (ORDER BY n.course_name, n.subject_name),
         n.course_name, s.subject_id
  FROM new_courses n JOIN (SELECT subject_name, min(subject_id) AS subject_id FROM subjects GROUP BY 1) s USING (subject_name)
), new_packages AS (
  SELECT DISTINCT duration AS package_name FROM feeding WHERE duration IS NOT NULL
  EXCEPT SELECT package_name FROM known_packages
), packages AS (
  SELECT package_id, package_name FROM known_packages
  UNION ALL
  SELECT (SELECT coalesce(max(package_id), 0) FROM known_packages) + row_number() OVER (ORDER BY package_name),
         package_name FROM new_packages
)
SELECT 'subject' AS dim, CAST(subject_id AS BIGINT) AS id, subject_name AS name, CAST(NULL AS BIGINT) AS subject_id FROM subjects
UNION ALL SELECT 'course', CAST(course_id AS BIGINT), course_name, CAST(subject_id AS BIGINT) FROM courses
UNION ALL SELECT 'package', CAST(package_id AS BIGINT), package_name, NULL FROM packages
