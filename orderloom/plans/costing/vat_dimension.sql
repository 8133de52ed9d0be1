-- The first listing of each sku in the product sheet.
SELECT sku,
       min(row_no) AS row_no,
       first(vat_pct ORDER BY row_no) AS vat_pct,
       count(*) AS listings,
       count(DISTINCT coalesce(vat_pct::VARCHAR, 'none')) > 1 AS conflicting
FROM vat_rates
WHERE {{filled sku}}
GROUP BY sku
