{cleaned_orders}
SELECT name, source, order_ts AS order_date,
       CASE WHEN plain THEN coalesce(try_cast(trunc(try_cast(num AS DECIMAL(38,18))) AS BIGINT), 0) ELSE 0 END AS amount,
       subjects, course_name, duration
FROM valued
