-- Each current order's place on its shop's pages of 500.
SELECT shop, order_no, order_day,
       ahead // 500 AS page_no,
       (ahead % 500 + 1)::INT AS page_pos,
       page_no = max(ahead // 500) OVER (PARTITION BY shop) AS last_page
FROM (
    SELECT *, row_number() OVER (PARTITION BY shop ORDER BY order_day, order_no) - 1 AS ahead
    FROM {{current_day_orders}}
)
