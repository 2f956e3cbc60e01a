-- Ids of known names and the next free ones for new names, and the facts with their ids.
, new_subjects AS (
  SELECT DISTINCT unnest(subject_list) AS subject_name FROM feeding
  EXCEPT SELECT subject_name FROM known_subjects
), subjects AS (
  SELECT subject_id, subject_name FROM known_subjects
  UNION ALL
  SELECT (SELECT coalesce(max(subject_id), 0) FROM known_subjects) + row_number() OVER (ORDER BY subject_name),
         subject_name FROM new_subjects
), subject_ids AS (
  SELECT subject_name, min(subject_id) AS subject_id FROM subjects GROUP BY 1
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
  FROM new_courses n JOIN subject_ids s USING (subject_name)
), new_packages AS (
  SELECT DISTINCT duration AS package_name FROM feeding WHERE duration IS NOT NULL
  EXCEPT SELECT package_name FROM known_packages
), packages AS (
  SELECT package_id, package_name FROM known_packages
  UNION ALL
  SELECT (SELECT coalesce(max(package_id), 0) FROM known_packages) + row_number() OVER (ORDER BY package_name),
         package_name FROM new_packages
), course_lookup AS (
  SELECT c.course_name, s.subject_name, min(c.course_id) AS course_id
  FROM courses c JOIN subject_ids s USING (subject_id) GROUP BY 1, 2
), package_lookup AS (
  SELECT package_name, min(package_id) AS package_id FROM packages GROUP BY 1
), fact_rows AS (
  SELECT CAST(1000 AS BIGINT) AS user_id, CAST(cl.course_id AS BIGINT) AS course_id,
         CAST(pl.package_id AS BIGINT) AS package_id, f.order_date, f.amount, 'completed' AS payment_status,
         f.course_name, f.subject_name, f.package_name
  FROM facts f
  LEFT JOIN course_lookup cl ON f.course_name = cl.course_name AND f.subject_name = cl.subject_name
  LEFT JOIN package_lookup pl ON f.package_name = pl.package_name
), numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY order_date, course_id NULLS FIRST, package_id NULLS FIRST, amount) AS BIGINT) AS order_id, *
  FROM fact_rows
)
