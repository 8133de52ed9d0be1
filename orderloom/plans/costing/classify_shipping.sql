-- The shipping label of every order line.
WITH winners AS (
    SELECT m.shipping_mode, min(r.rule_no) AS rule_no, arg_min(r.shipping_label, r.rule_no) AS label
    FROM (SELECT DISTINCT shipping_mode FROM order_lines WHERE shipping_mode <> '') m
    JOIN shipping_rules r ON contains(lower(m.shipping_mode), lower(r.match_text))
    GROUP BY ALL
)
SELECT line_id,
       CASE WHEN rule_no IS NOT NULL THEN 'rule' WHEN shipping_mode <> '' THEN 'unmatched' ELSE 'default' END
           AS outcome,
       rule_no,
       CASE WHEN shipping_mode <> '' THEN coalesce(label, shipping_mode)
            WHEN sku = 'WELCOMEPACK' THEN 'FCS Futárszolgálat'
            ELSE 'Előfizetés' END AS shipping_label
FROM order_lines LEFT JOIN winners USING (shipping_mode)
