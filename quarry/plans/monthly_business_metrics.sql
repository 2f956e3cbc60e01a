{cleaned_orders}
, sold AS (
  SELECT CAST(date_trunc('month', order_day) AS DATE) AS month, amount_value AS amount, duration AS package,
         CASE WHEN course_name IS NOT NULL THEN subject_list[1] END AS subject,
         nullif(lower(trim(source, (SELECT string_agg(chr(CAST(c AS INT)), '') FROM (
           SELECT unnest([9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288] || range(8192, 8203)) AS c)))), '') AS channel
  FROM cleaned WHERE fits AND NOT name_rejected
), grouped AS (
  SELECT month, unnest(['total', 'channel', 'subject', 'package']) AS breakdown, unnest([NULL, channel, subject, package]) AS group_name, amount
  FROM sold
), months AS (
  SELECT month, breakdown, group_name, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
         CAST(coalesce(sum(amount) FILTER (amount < 0), 0) AS DECIMAL(20,2)) AS refunds
  FROM grouped GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue
FROM months m LEFT JOIN months p
  ON p.breakdown = m.breakdown AND p.group_name IS NOT DISTINCT FROM m.group_name AND p.month = m.month - INTERVAL 1 MONTH
