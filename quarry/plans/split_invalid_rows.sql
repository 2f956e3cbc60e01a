{cleaned_orders}
SELECT name, source, order_date, amount, subjects, course_name, duration,
       list_sort(list_filter([
         CASE WHEN NOT fits THEN 'amount_out_of_range' END,
         CASE WHEN length(course_name) > 255 THEN 'course_name_too_long' END,
         CASE WHEN length(duration) > 255 THEN 'duration_too_long' END,
         CASE WHEN len(list_filter(subject_list, lambda s: length(s) > 100)) > 0 THEN 'subject_too_long' END
       ], lambda r: r IS NOT NULL)) AS reasons
FROM cleaned
WHERE NOT fits OR name_rejected
