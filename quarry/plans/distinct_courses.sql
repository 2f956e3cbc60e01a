{cleaned_orders}
SELECT DISTINCT course_name, unnest(subject_list) AS subject_name FROM feeding WHERE course_name IS NOT NULL
