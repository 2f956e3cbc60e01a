{cleaned_orders}
{dimension_ids}
SELECT order_id, user_id, order_date, amount,
       CASE WHEN course_id IS NOT NULL THEN course_name END AS course_name,
       CASE WHEN course_id IS NOT NULL THEN subject_name END AS subject_name,
       CASE WHEN package_id IS NOT NULL THEN package_name END AS package_name, payment_status
FROM numbered
