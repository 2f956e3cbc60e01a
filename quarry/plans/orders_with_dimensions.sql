{cleaned_orders}
SELECT order_date, amount, course_name, subject_name, package_name
FROM facts WHERE course_name IS NOT NULL AND package_name IS NOT NULL
