-- Each block with its extent, its orders and the repeat number of its label.
SELECT book_id, sheet_name, marker_row, block_kind, block_label,
       max(row_no) AS last_row,
       count(order_id) AS order_rows,
       count(DISTINCT order_id) AS orders,
       row_number() OVER (PARTITION BY book_id, sheet_name, block_kind, block_label ORDER BY marker_row)
           AS label_no
FROM (
    SELECT *, if(row_role = 'data', nullif(regexp_extract({{trimmed col_a}}, '^[0-9]+$'), ''), NULL) AS order_id
    FROM {{blocks_from_markers}}
    WHERE marker_row IS NOT NULL
)
GROUP BY book_id, sheet_name, marker_row, block_kind, block_label
