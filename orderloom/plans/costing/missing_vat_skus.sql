-- Settled skus without a VAT rate, each with a listing that differs only in case or padding.
WITH sold AS (
    SELECT sku, count(*) AS line_count, coalesce(sum(exact_net) / 1e12, 0) AS net
    FROM {{priced_lines}}
    WHERE settled AND vat_pct IS NULL AND {{filled sku}}
    GROUP BY sku
)
SELECT s.sku,
       if(EXISTS (FROM vat_rates r WHERE r.sku = s.sku), 'no_rate', 'unlisted') AS reason,
       line_count, net, v.sku AS similar_sku, v.vat_pct AS similar_pct
FROM sold s
LEFT JOIN {{vat_dimension}} v ON v.vat_pct IS NOT NULL AND {{folded v.sku}} = {{folded s.sku}}
QUALIFY row_number() OVER (PARTITION BY s.sku ORDER BY v.row_no) = 1
