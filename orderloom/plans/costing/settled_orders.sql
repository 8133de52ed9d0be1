-- The order lines that count as settled.
SELECT line_id, shop, order_no, customer_group, order_month, order_status, sku
FROM {{tested_lines}}
WHERE settled
