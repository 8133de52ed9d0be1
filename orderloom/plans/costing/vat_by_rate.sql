-- Settled goods per shop, month and VAT rate.
SELECT booked_shop AS shop, order_month, vat_pct,
       count(*) AS line_count,
       sum(exact_net) / 1e12 AS net,
       sum(l.gross) AS gross,
       ((sum(l.gross) * 10)::HUGEINT * 100000000000 - sum(exact_net)) / 1e12 AS vat
FROM {{priced_lines}} l
WHERE settled AND exact_net IS NOT NULL
GROUP BY booked_shop, order_month, vat_pct
