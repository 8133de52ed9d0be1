-- The ten skus with the most settled net revenue per shop and month.
WITH sales AS (
    SELECT shop, order_month, sku,
           first(product_name ORDER BY line_id) FILTER (product_name IS NOT NULL) AS product_name,
           sum(quantity) AS units,
           round(sum(exact_net)::DECIMAL(38, 0) * 0.000000000001, 2)::DECIMAL(38, 2) AS net
    FROM {{priced_lines}}
    WHERE settled AND order_month IS NOT NULL AND exact_net IS NOT NULL AND {{filled sku}}
    GROUP BY shop, order_month, sku
)
SELECT shop, order_month,
       (row_number() OVER (PARTITION BY shop, order_month ORDER BY net DESC, sku))::INT AS sales_rank,
       sku, product_name, units, net
FROM sales
QUALIFY sales_rank <= 10
