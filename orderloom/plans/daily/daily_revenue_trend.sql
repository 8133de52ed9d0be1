-- Each shop's daily totals without gaps, with moving figures.
WITH totals AS {{daily_totals}},
calendar AS (
    SELECT shop, unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
    FROM totals
    GROUP BY shop
), filled AS (
    SELECT shop, order_day, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN totals USING (shop, order_day)
)
SELECT *,
       (sum(revenue) OVER week)::DOUBLE / count(*) OVER week AS mean_7d,
       revenue - lag(revenue, 7) OVER (PARTITION BY shop ORDER BY order_day) AS week_change,
       sum(revenue) OVER (PARTITION BY shop, date_trunc('month', order_day) ORDER BY order_day) AS month_to_date
FROM filled
WINDOW week AS (PARTITION BY shop ORDER BY order_day ROWS 6 PRECEDING)
