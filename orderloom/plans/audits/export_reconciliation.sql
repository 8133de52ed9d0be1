-- Each order's net total by its lines and by its daily export.
WITH by_lines AS (
    SELECT shop, order_no, count(*) AS lines, sum(coalesce(net_total, 0)) AS lines_net
    FROM order_lines
    GROUP BY ALL
), by_day AS (
    SELECT shop, order_no, coalesce(net_total, 0)::DECIMAL(38, 6) AS day_net FROM {{current_day_orders}}
)
SELECT shop, order_no, coalesce(lines, 0) AS line_count, lines_net, day_net, lines_net - day_net AS difference,
       CASE WHEN day_net IS NULL THEN 'only_lines' WHEN lines_net IS NULL THEN 'only_day'
            WHEN abs(difference) <= 0.01 THEN 'match' ELSE 'differs' END AS verdict
FROM by_lines FULL JOIN by_day USING (shop, order_no)
WHERE {{filled order_no}}
