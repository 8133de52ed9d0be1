-- Current orders and their revenue per shop and day.
SELECT shop, order_day, count(*) AS orders, round(sum(revenue), 2)::DECIMAL(38, 2) AS revenue
FROM {{current_day_orders}}
GROUP BY shop, order_day
