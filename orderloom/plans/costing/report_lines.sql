-- Both costing reports in their layout.
SELECT settled, line_id, order_no, customer_group, email, unit_net_price, order_month, shipping_label,
       payment_mode, order_status, zip, country, city, tax_no, quantity, sku, unit_price, net, vat_pct, gross,
       shipping_share, handling_share, discount_share, total_gross, product_name, total_net,
       booked_shop AS shop
FROM {{costed_lines}}
