-- The days whose first exported figures differ from the current ones.
WITH first_rows AS (
    SELECT *
    FROM {{valued_day_orders}}
    QUALIFY load_day = min(load_day) OVER (PARTITION BY shop, order_day)
        AND row_number() OVER (PARTITION BY shop, order_day, load_day, order_no
                               ORDER BY exported_at DESC, export_id DESC, row_no DESC) = 1
), first_totals AS (
    SELECT shop, order_day, load_day AS first_load, count(*) AS first_orders,
           round(sum(revenue), 2)::DECIMAL(38, 2) AS first_revenue
    FROM first_rows
    GROUP BY ALL
)
SELECT shop, order_day, first_load, first_orders, coalesce(orders, 0) AS final_orders,
       first_revenue, coalesce(revenue, 0) AS final_revenue
FROM first_totals LEFT JOIN {{daily_totals}} USING (shop, order_day)
WHERE first_orders <> final_orders OR first_revenue <> final_revenue
