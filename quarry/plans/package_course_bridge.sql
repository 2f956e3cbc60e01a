{cleaned_orders}
{dimension_ids}
SELECT DISTINCT CAST(pl.package_id AS BIGINT) AS package_id, CAST(cl.course_id AS BIGINT) AS course_id
FROM links l
JOIN course_lookup cl ON l.course_name = cl.course_name AND l.subject_name = cl.subject_name
JOIN package_lookup pl ON l.package_name = pl.package_name
