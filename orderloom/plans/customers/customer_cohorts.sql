-- Customers by the month of their first settled order and the months in which they bought.
WITH visits AS (
    SELECT DISTINCT {{folded email}} AS customer, date_trunc('month', {{day order_date}}) AS month
    FROM {{tested_lines}}
    WHERE settled AND order_month IS NOT NULL AND {{filled email}}
), counts AS (
    SELECT strftime(cohort, '%Y.%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_since,
           count(*) AS customers
    FROM (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort FROM visits)
    GROUP BY ALL
)
SELECT *, first(customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
       customers / cohort_size AS retention
FROM counts
