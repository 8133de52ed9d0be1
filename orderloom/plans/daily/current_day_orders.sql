-- The most recently exported row of each order.
SELECT *
FROM {{valued_day_orders}}
QUALIFY row_number() OVER (PARTITION BY shop, order_no ORDER BY exported_at DESC, export_id DESC, row_no DESC) = 1
