{cleaned_orders}
SELECT subject_name, package_name, count(DISTINCT course_name) AS subject_courses_count
FROM links GROUP BY ALL
