-- Each distinct subjects text as its ordered list of stripped, non-empty items.
SELECT subjects AS subjects_text,
       CASE WHEN subjects IS NULL OR subjects IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN []
            ELSE list_filter(list_transform(string_split(subjects, ','), lambda s: trim(s, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), lambda s: s <> '') END
         AS subject_list
FROM (SELECT DISTINCT subjects FROM order_sheet)
