-- The costing of the lines that the old spreadsheet's "other orders" filter keeps.
SELECT line_id, order_no, customer_group, email, unit_net_price, order_month, shipping_label, payment_mode,
       order_status, zip, country, city, tax_no, quantity, sku, unit_price, net, vat_pct, gross,
       coalesce(shipping_fee, 0)::DOUBLE / divisor AS shipping_share,
       coalesce(handling_fee, 0)::DOUBLE / divisor AS handling_share,
       coalesce(discount, 0)::DOUBLE / divisor AS discount_share,
       gross::DOUBLE + (shipping_share + handling_share + discount_share) AS total_gross,
       product_name,
       net + (shipping_share + handling_share + discount_share) / 1.27 AS total_net,
       booked_shop AS shop
FROM (
    SELECT *, if({{filled order_no}}, count(*) OVER (PARTITION BY shop, order_no), NULL) AS divisor
    FROM {{priced_lines}}
    WHERE (retail AND statuses < 4) OR clubs < 4
)
