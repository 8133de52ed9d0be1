-- The daily totals with one row per metric.
SELECT *, amount::VARCHAR AS amount_text
FROM (
    SELECT shop, order_day,
           unnest(['Orders', 'Revenue']) AS metric,
           unnest([orders::DECIMAL(38, 2), revenue]) AS amount
    FROM {{daily_totals}}
)
