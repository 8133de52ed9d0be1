-- The daily summary once every export has arrived.
SELECT * FROM {{daily_totals}}
