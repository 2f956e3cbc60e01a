-- The first seven sheet columns by position, filler dropped.
SELECT name, source, order_date, amount, subjects, course_name, duration FROM order_sheet
