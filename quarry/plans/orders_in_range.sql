{cleaned_orders}
SELECT order_date, amount, course_name, subject_name, package_name
FROM facts
WHERE order_date >= DATE '2025-01-01' AND order_date < DATE '2025-02-01' AND course_name IS NOT NULL
