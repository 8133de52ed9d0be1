-- Settled orders, goods and fees per shop, month and shipping label.
SELECT *, orders / nullif(sum(orders) OVER (PARTITION BY shop, order_month), 0) AS order_share
FROM (
    SELECT booked_shop AS shop, order_month, shipping_label,
           count(*) AS line_count,
           count(DISTINCT order_no) FILTER ({{filled order_no}}) AS orders,
           coalesce(sum(exact_net) / 1e12, 0) AS net,
           coalesce(fsum(shipping_share), 0) AS shipping_fees,
           coalesce(fsum(handling_share), 0) AS handling_fees
    FROM {{costed_lines}}
    WHERE settled
    GROUP BY booked_shop, order_month, shipping_label
)
