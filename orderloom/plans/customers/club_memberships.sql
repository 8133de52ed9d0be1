-- Each customer's unbroken membership periods.
WITH purchases AS (
    SELECT DISTINCT {{folded email}} AS customer, {{day order_date}} AS day,
           CASE WHEN contains(sku, 'KLUBEVES') THEN 12 WHEN contains(sku, 'KLUB6HONAPOS') THEN 6
                WHEN contains(sku, 'KLUB3HONAPOS') THEN 3 END AS months
    FROM order_lines
    WHERE customer <> '' AND day IS NOT NULL AND months IS NOT NULL
), starts AS (
    SELECT DISTINCT customer, day AS starts_on
    FROM purchases p
    WHERE NOT EXISTS (
        FROM purchases e WHERE e.customer = p.customer AND e.day < p.day AND e.day + to_months(e.months) >= p.day)
)
SELECT p.customer, starts_on,
       max(day + to_months(months))::DATE AS ends_on,
       count(*) AS purchases,
       starts_on <= DATE '2025-10-15' AND ends_on > DATE '2025-10-15' AS active
FROM purchases p ASOF JOIN starts s ON p.customer = s.customer AND p.day >= s.starts_on
GROUP BY p.customer, starts_on
