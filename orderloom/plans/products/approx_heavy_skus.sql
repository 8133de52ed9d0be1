-- The skus on at least one percent of their shop's lines.
SELECT shop, sku, (sum(count(*)) OVER (PARTITION BY shop))::BIGINT AS shop_lines, count(*) AS approx_lines
FROM order_lines
WHERE {{filled sku}}
GROUP BY shop, sku
QUALIFY 100 * approx_lines >= shop_lines
