-- What each day's load did to each shop's orders.
WITH loads AS (
    SELECT load_day, shop, order_no,
           (order_day, order_status, net_total, discount, shipping_fee, handling_fee) AS content
    FROM {{valued_day_orders}}
    QUALIFY row_number() OVER (PARTITION BY shop, order_no, load_day
                               ORDER BY exported_at DESC, export_id DESC, row_no DESC) = 1
), steps AS (
    SELECT *, row_number() OVER history = 1 AS is_new, lag(content) OVER history AS stored
    FROM loads
    WINDOW history AS (PARTITION BY shop, order_no ORDER BY load_day)
)
SELECT load_day, shop,
       count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND content IS DISTINCT FROM stored) AS updated,
       count(*) FILTER (NOT is_new AND content IS NOT DISTINCT FROM stored) AS unchanged,
       (sum(inserted) OVER (PARTITION BY shop ORDER BY load_day))::BIGINT AS stored_orders
FROM steps
GROUP BY load_day, shop
