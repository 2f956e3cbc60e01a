{cleaned_orders}
, totals AS (
  SELECT course_name, subject_name, count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue
  FROM facts
  WHERE order_date >= DATE '2025-01-01' AND order_date < DATE '2025-02-01' AND course_name IS NOT NULL
  GROUP BY ALL
)
SELECT course_name, subject_name, sales_count, total_revenue,
       CAST(row_number() OVER (ORDER BY sales_count DESC, total_revenue DESC, course_name, subject_name) AS INTEGER) AS sales_rank
FROM totals
ORDER BY sales_rank
LIMIT 5
