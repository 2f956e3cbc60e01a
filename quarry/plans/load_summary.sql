{cleaned_orders}
{dimension_ids}
SELECT * FROM (VALUES
  ('sheet_lines', (SELECT count(*) FROM order_sheet)),
  ('empty_lines', (SELECT count(*) FROM na) - (SELECT count(*) FROM lines)),
  ('facts_loaded', (SELECT count(*) FROM facts)),
  ('lines_rejected', (SELECT count(*) FROM cleaned) - (SELECT count(*) FROM facts)),
  ('subjects', (SELECT count(*) FROM subjects)),
  ('courses', (SELECT count(*) FROM courses)),
  ('packages', (SELECT count(*) FROM packages)),
  ('new_subjects', (SELECT count(*) FROM new_subjects)),
  ('new_courses', (SELECT count(*) FROM new_courses)),
  ('new_packages', (SELECT count(*) FROM new_packages)),
  ('bridge_links', (SELECT count(*) FROM (SELECT DISTINCT pl.package_id, cl.course_id FROM links l
      JOIN course_lookup cl ON l.course_name = cl.course_name AND l.subject_name = cl.subject_name
      JOIN package_lookup pl ON l.package_name = pl.package_name)))
) AS t(metric, value)
