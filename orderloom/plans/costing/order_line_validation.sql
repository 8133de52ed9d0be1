-- Each fault of each order line.
WITH checks AS (
    SELECT line_id, shop, order_no,
           NOT {{filled order_no}} AS no_order_no,
           {{day order_date}} IS NULL AS bad_date,
           {{number quantity}} IS NULL AS bad_quantity,
           {{number unit_net_price}} IS NULL AS bad_price,
           vat_pct IS NULL AS no_vat,
           {{filled order_no}}
               AND count(DISTINCT (coalesce(shipping_fee, 0), coalesce(handling_fee, 0), coalesce(discount, 0)))
                   OVER (PARTITION BY shop, order_no) > 1 AS fee_conflict,
           line_id > min(line_id) OVER (
               PARTITION BY shop, order_no, customer_group, email, order_date, shipping_mode, payment_mode,
                   order_status, city, zip, country, tax_no, shipping_fee, handling_fee, discount, product_name,
                   sku, quantity, unit_net_price, net_total) AS repeated
    FROM order_lines LEFT JOIN {{vat_dimension}} USING (sku)
)
SELECT line_id, reason, shop, order_no
FROM checks UNPIVOT (failed FOR reason IN (COLUMNS(* EXCLUDE (line_id, shop, order_no))))
WHERE failed
