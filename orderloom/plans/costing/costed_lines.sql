-- Every order line with its share of the order's fees within its own report.
SELECT *,
       if({{filled order_no}}, count(*) OVER (PARTITION BY settled, shop, order_no), NULL) AS divisor,
       coalesce(shipping_fee, 0)::DOUBLE / divisor AS shipping_share,
       coalesce(handling_fee, 0)::DOUBLE / divisor AS handling_share,
       coalesce(discount, 0)::DOUBLE / divisor AS discount_share,
       gross::DOUBLE + (shipping_share + handling_share + discount_share) AS total_gross,
       net + (shipping_share + handling_share + discount_share) / 1.27 AS total_net
FROM {{priced_lines}}
