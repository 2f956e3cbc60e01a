{cleaned_orders}
{dimension_ids}
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS rows, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_total
FROM numbered GROUP BY 1
