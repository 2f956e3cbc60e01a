{cleaned_orders}
{dimension_ids}
SELECT order_id, user_id, course_id, package_id, order_date, amount, payment_status FROM numbered
