{cleaned_orders}
, counts AS (
  SELECT l.subject_name, l.package_name, count(*) AS order_count
  FROM facts f JOIN links l ON f.package_name = l.package_name
  GROUP BY ALL
), courses AS (
  SELECT subject_name, package_name, count(DISTINCT course_name) AS subject_courses_count
  FROM links GROUP BY ALL
), ranked AS (
  SELECT c.*, s.subject_courses_count,
         row_number() OVER (PARTITION BY c.subject_name ORDER BY c.order_count DESC, c.package_name) AS popularity_rank
  FROM counts c JOIN courses s USING (subject_name, package_name)
)
SELECT subject_name, package_name, order_count, subject_courses_count, CAST(popularity_rank AS INTEGER) AS popularity_rank
FROM ranked WHERE popularity_rank <= 3
ORDER BY subject_name, popularity_rank
