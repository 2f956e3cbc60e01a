{cleaned_orders}
SELECT l.subject_name, l.package_name, count(*) AS order_count
FROM facts f JOIN links l ON f.package_name = l.package_name
GROUP BY ALL
