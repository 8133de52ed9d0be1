-- The costing report once every line has arrived.
SELECT line_id, shop, order_no, order_month, sku, shipping_label, net, vat_pct, gross,
       shipping_share, handling_share, discount_share, total_gross, total_net
FROM {{order_line_costing}}
