-- Control totals of both reports over the three months before the default run date.
WITH base AS (
    SELECT *,
           (coalesce(shipping_fee, 0) + coalesce(handling_fee, 0) + coalesce(discount, 0))::DOUBLE
               / if({{filled order_no}}, count(*) OVER (PARTITION BY settled, shop, order_no), NULL) AS fees
    FROM {{priced_lines}}
    WHERE {{day order_date}} BETWEEN DATE '2025-07-01' AND DATE '2025-10-01'
)
SELECT booked_shop AS shop,
       if(settled, 'settled', 'other') AS report,
       count(*) AS line_count,
       count(DISTINCT order_no) FILTER ({{filled order_no}}) AS orders,
       count(*) FILTER (vat_pct IS NULL) AS lines_without_vat,
       coalesce(fsum(net + fees / 1.27), 0) AS total_net,
       coalesce(fsum(gross::DOUBLE + fees), 0) AS total_gross
FROM base
GROUP BY booked_shop, settled
