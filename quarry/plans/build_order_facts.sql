{cleaned_orders}
{dimension_ids}
SELECT user_id, course_id, package_id, order_date, amount, payment_status FROM fact_rows
