{cleaned_orders}
SELECT DISTINCT unnest(subject_list) AS subject_name FROM feeding
