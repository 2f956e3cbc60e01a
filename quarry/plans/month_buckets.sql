{cleaned_orders}
SELECT DISTINCT order_date, CAST(date_trunc('month', order_date) AS DATE) AS month,
       strftime(order_date, '%Y-%m') AS month_label
FROM facts
