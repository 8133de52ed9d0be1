-- The pairs of skus that share at least three baskets.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS baskets
    FROM (SELECT DISTINCT shop, order_no, sku FROM order_lines WHERE {{filled order_no}} AND {{filled sku}})
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (shop, order_no)) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.shop = b.shop AND a.order_no = b.order_no AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets
HAVING count(*) >= 3
