-- Every order line with its label, net and gross. Exact values are whole numbers of 1e-12 and 1e-18.
WITH numbers AS (
    SELECT l.* REPLACE ({{number l.quantity}} AS quantity),
           {{number l.unit_net_price}} AS unit_price,
           replace(l.shop, 'Zsibongo Marketplace', 'bodzarix') AS booked_shop,
           v.vat_pct, s.shipping_label
    FROM {{tested_lines}} l
    JOIN {{classify_shipping}} s ON s.line_id = l.line_id
    LEFT JOIN {{vat_dimension}} v ON v.sku = l.sku
), exact AS (
    SELECT *,
           (quantity::DECIMAL(38, 6) * 1000000)::HUGEINT * (unit_price::DECIMAL(38, 6) * 1000000)::HUGEINT
               AS exact_net,
           exact_net * (1000000 + (vat_pct * 10000)::HUGEINT) AS exact_gross
    FROM numbers
)
SELECT *,
       exact_net / 1e12 AS net,
       (sign(exact_gross) * ((abs(exact_gross) + 99999999999999999) // 100000000000000000))::DECIMAL(36, 0) * 0.1
           AS gross
FROM exact
