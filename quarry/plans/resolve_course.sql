{cleaned_orders}
{dimension_ids}, pairs AS (
  SELECT DISTINCT course_name, subjects FROM na
)
SELECT p.course_name, p.subjects, CAST(cl.course_id AS BIGINT) AS course_id
FROM pairs p
LEFT JOIN course_lookup cl
  ON p.course_name = cl.course_name
 AND cl.subject_name = coalesce(list_filter(list_transform(string_split(p.subjects, ','), lambda s: trim(s, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), lambda s: s <> ''), [])[1]
