-- The distinct orders of each shop and week, under each month of the week, once every export has arrived.
SELECT shop,
       unnest(list_distinct([strftime(monday, '%Y-%m'), strftime(monday + 6, '%Y-%m')])) AS batch_month,
       strftime(monday, '%Y.%m.%d-') || strftime(monday + 6, '%Y.%m.%d') AS batch_label,
       orders_in_week
FROM (
    SELECT shop, date_trunc('week', order_day)::DATE AS monday, count(DISTINCT order_no) AS orders_in_week
    FROM day_orders
    GROUP BY ALL
)
