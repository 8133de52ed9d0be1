-- The selector entries to visit, with their shops' numbers of orders.
WITH kept AS (
    SELECT *
    FROM shop_list
    WHERE {{folded shop_title}} NOT IN ('', 'csigavenda.example', 'gombalomb.example', 'dongotura.example')
    QUALIFY row_number() OVER (PARTITION BY {{folded shop_title}} ORDER BY entry_no) = 1
)
SELECT entry_no, shop,
       {{trimmed shop_title}} AS title,
       {{underscored shop_title}} AS canonical_title,
       row_number() OVER (ORDER BY entry_no) AS visit_no,
       (SELECT count(DISTINCT order_no) FROM day_orders d WHERE d.shop = kept.shop) AS orders
FROM kept
