-- Each distinct amount text as a whole number truncated toward zero, 0 for junk.
WITH t AS (
  SELECT amount AS amount_text, replace(replace(amount, ' ', ''), ',', '.') AS num FROM (SELECT DISTINCT amount FROM order_sheet)
)
SELECT amount_text,
       CASE WHEN coalesce(regexp_full_match(num, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)
            THEN coalesce(try_cast(trunc(try_cast(num AS DECIMAL(38,18))) AS BIGINT), 0) ELSE 0 END AS amount
FROM t
