-- The order sheet cleaned as the loader cleans it: NA strings to NULL,
-- empty lines dropped, subjects split and stripped, amounts and dates parsed.
WITH na AS (
  SELECT
    CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END AS name,
    CASE WHEN source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE source END AS source,
    CASE WHEN order_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_date END AS order_date,
    CASE WHEN amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE amount END AS amount,
    CASE WHEN subjects IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE subjects END AS subjects,
    CASE WHEN course_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE course_name END AS course_name,
    CASE WHEN duration IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE duration END AS duration
  FROM order_sheet
), lines AS (
  SELECT * FROM na
  WHERE coalesce(name, source, order_date, amount, subjects, course_name, duration) IS NOT NULL
), split AS (
  SELECT *,
    coalesce(list_filter(list_transform(string_split(subjects, ','), lambda s: trim(s, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))),
                         lambda s: s <> ''), []) AS subject_list,
    replace(replace(amount, ' ', ''), ',', '.') AS num,
    CASE
      WHEN regexp_full_match(order_date, '\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{2}:\d{2})?') THEN coalesce(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_date, '%Y-%m-%d'))
      WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}:\d{2})?') THEN coalesce(try_strptime(order_date, '%m/%d/%Y %H:%M:%S'), try_strptime(order_date, '%m/%d/%Y'), try_strptime(order_date, '%d/%m/%Y %H:%M:%S'), try_strptime(order_date, '%d/%m/%Y'))
      WHEN regexp_full_match(order_date, '\d{1,2}\.\d{1,2}\.\d{4}( \d{1,2}:\d{2}:\d{2})?') THEN coalesce(try_strptime(order_date, '%m.%d.%Y %H:%M:%S'), try_strptime(order_date, '%m.%d.%Y'), try_strptime(order_date, '%d.%m.%Y %H:%M:%S'), try_strptime(order_date, '%d.%m.%Y'))
    END AS order_ts
  FROM lines
), valued AS (
  SELECT *,
    coalesce(regexp_full_match(num, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false) AS plain
  FROM split
), exact AS (
  SELECT *, CASE WHEN plain THEN try_cast(num AS DECIMAL(38,2)) END AS exact_amount FROM valued
), cleaned AS (
  SELECT *,
    NOT (plain AND (exact_amount IS NULL OR abs(exact_amount) >= 100000000)) AS fits,
    CASE WHEN NOT plain THEN CAST(0 AS DECIMAL(10,2))
         WHEN NOT (plain AND (exact_amount IS NULL OR abs(exact_amount) >= 100000000))
         THEN CAST(exact_amount AS DECIMAL(10,2)) END AS amount_value,
    coalesce(CAST(order_ts AS DATE), DATE '2026-03-01') AS order_day,
    (coalesce(length(course_name) > 255, false) OR coalesce(length(duration) > 255, false)
     OR len(list_filter(subject_list, lambda s: length(s) > 100)) > 0) AS name_rejected
  FROM exact
), feeding AS (
  SELECT * FROM cleaned WHERE NOT name_rejected
), facts AS (
  SELECT order_day AS order_date, amount_value AS amount,
    CASE WHEN course_name IS NOT NULL AND subject_list[1] IS NOT NULL THEN course_name END AS course_name,
    CASE WHEN course_name IS NOT NULL AND subject_list[1] IS NOT NULL THEN subject_list[1] END AS subject_name,
    duration AS package_name
  FROM cleaned WHERE fits AND NOT name_rejected
), links AS (
  SELECT DISTINCT duration AS package_name, course_name, unnest(subject_list) AS subject_name
  FROM feeding WHERE course_name IS NOT NULL AND duration IS NOT NULL
)
