-- The settled costing lines summed per order.
SELECT shop, order_no,
       count(*) AS line_count,
       count(*) FILTER (gross IS NULL) AS unpriced_lines,
       coalesce(sum(exact_net) / 1e12, 0) AS net,
       fsum(shipping_share) AS shipping,
       fsum(handling_share) AS handling,
       fsum(discount_share) AS discount,
       coalesce(fsum(total_net), 0) AS total_net,
       coalesce(fsum(total_gross), 0) AS total_gross
FROM {{costed_lines}}
WHERE settled AND {{filled order_no}}
GROUP BY shop, order_no
