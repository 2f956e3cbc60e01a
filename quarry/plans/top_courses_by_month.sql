{cleaned_orders}
, monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, course_name, subject_name,
         count(*) AS sales_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue
  FROM facts WHERE course_name IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY sales_count DESC, total_revenue DESC,
                                course_name, subject_name) AS sales_rank
  FROM monthly
)
SELECT strftime(m, '%Y-%m') AS month, course_name, subject_name, sales_count, total_revenue,
       CAST(sales_rank AS INTEGER) AS sales_rank
FROM ranked WHERE sales_rank <= 5
ORDER BY month DESC, sales_rank
