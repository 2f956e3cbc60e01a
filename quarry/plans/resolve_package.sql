{cleaned_orders}
{dimension_ids}
SELECT d.duration, CAST(pl.package_id AS BIGINT) AS package_id
FROM (SELECT DISTINCT duration FROM na) d LEFT JOIN package_lookup pl ON d.duration = pl.package_name
