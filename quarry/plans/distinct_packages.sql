{cleaned_orders}
SELECT DISTINCT duration AS package_name FROM feeding WHERE duration IS NOT NULL
