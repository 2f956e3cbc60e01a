{cleaned_orders}
SELECT name, source, order_date, amount, subjects, course_name, duration FROM lines
