-- The lines that each of the old column filters keeps, per shop.
WITH hits AS (
    SELECT *,
           contains(coalesce(sku, ''), 'WELCOMEPACK') AS welcome,
           clubs - welcome::INT AS memberships,
           retail AND statuses < 4 AS lacks_a_status
    FROM {{tested_lines}}
), tests AS (
    SELECT shop, settled AS is_settled, settled,
           (retail AND statuses > 0) OR clubs = 4 AS settled_strict,
           NOT settled AS other_complement,
           lacks_a_status OR clubs < 4 AS other_literal,
           lacks_a_status OR clubs = 0 AS other_price,
           lacks_a_status OR NOT (welcome AND memberships = 0) AS other_shipping,
           lacks_a_status OR (NOT welcome AND memberships = 3) AS other_fees,
           retail AND statuses = 0 AND clubs < 4 AS other_label
    FROM hits
)
SELECT shop, variant,
       count(*) FILTER (kept) AS kept_lines,
       count(*) FILTER (kept AND is_settled) AS also_settled
FROM tests UNPIVOT (kept FOR variant IN (COLUMNS(* EXCLUDE (shop, is_settled))))
GROUP BY ALL
