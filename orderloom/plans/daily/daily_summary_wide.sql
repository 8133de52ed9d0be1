-- The daily summary with one column per day of the month.
SELECT *
FROM (
    SELECT shop, strftime(order_day, '%Y-%m') AS summary_month, metric, strftime(order_day, 'd%d') AS day,
           amount_text
    FROM {{daily_summary_long}}
)
PIVOT (max(amount_text) FOR day IN (
    d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16,
    d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29, d30, d31))
