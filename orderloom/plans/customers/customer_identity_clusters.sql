-- The customers that shared tax numbers connect.
WITH RECURSIVE uses AS (
    SELECT DISTINCT {{folded email}} AS customer, nullif({{trimmed tax_no}}, '') AS tax_no
    FROM order_lines
    WHERE {{filled email}}
), reach(customer, other) AS (
    SELECT customer, customer FROM uses
    UNION
    SELECT r.customer, b.customer FROM reach r JOIN uses a ON a.customer = r.other JOIN uses b USING (tax_no)
), members AS (
    SELECT customer, min(other) AS cluster_id FROM reach GROUP BY customer
), clusters AS (
    SELECT cluster_id, count(DISTINCT customer) AS cluster_size, count(DISTINCT tax_no) AS tax_numbers
    FROM members JOIN uses USING (customer)
    GROUP BY cluster_id
)
SELECT customer, cluster_id, cluster_size, tax_numbers FROM members JOIN clusters USING (cluster_id)
