-- Every order line with its marked group, its month, how many statuses and club skus it names, and if it is settled.
SELECT *,
       strftime({{day order_date}}, '%Y.%m') AS order_month,
       regexp_matches(customer_group, 'Alapértelmezett|SAP9-Törzsvásárló|\|') AS retail,
       len([s FOR s IN ['Számlázva, átadva a futárnak', 'Személyesen átvéve',
                        'Részben számlázva, átadva a futárnak', 'Előfizetés számlázva']
            IF contains(order_status, s)]) AS statuses,
       len([k FOR k IN ['WELCOMEPACK', 'KLUBEVES', 'KLUB3HONAPOS', 'KLUB6HONAPOS'] IF contains(sku, k)]) AS clubs,
       (retail AND statuses > 0) OR clubs > 0 AS settled
FROM (SELECT * REPLACE (if({{filled customer_group}}, customer_group, '|') AS customer_group) FROM order_lines)
