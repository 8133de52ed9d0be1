-- Orders and revenue with subtotals. The division by 1.27 is done in whole numbers to stay exact.
WITH totals AS (
    SELECT ['shop_month', 'shop', 'month', 'all'][grouping(shop, order_month) + 1] AS grain,
           shop, order_month,
           count(*) AS orders,
           sum(revenue) AS revenue,
           ((127 * sum(goods) + 100 * sum(fees)) * 1000000)::HUGEINT AS scaled
    FROM (SELECT *, strftime(order_day, '%Y-%m') AS order_month FROM {{current_day_orders}})
    GROUP BY CUBE (shop, order_month)
    HAVING count(*) > 0
)
SELECT grain, coalesce(shop, 'ALL') AS shop, coalesce(order_month, 'ALL') AS order_month, orders,
       round(revenue, 2)::DECIMAL(38, 2) AS summary_revenue,
       (sign(scaled) * ((abs(scaled) + 635000) // 1270000))::DECIMAL(35, 0) * 0.01 AS report_revenue
FROM totals
