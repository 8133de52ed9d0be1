-- Each sheet row with its role and the block it stands in.
WITH marked AS (
    SELECT *,
           regexp_matches(col_a, '^(Day|Week): ') AS is_marker,
           max(if(is_marker, row_no, NULL)) OVER sheet AS marker_row,
           last_value(if(is_marker, col_a, NULL) IGNORE NULLS) OVER sheet AS marker
    FROM sheet_rows
    WINDOW sheet AS (PARTITION BY book_id, sheet_name ORDER BY row_no)
)
SELECT book_id, sheet_name, row_no, col_a,
       CASE WHEN is_marker THEN 'marker'
            WHEN NOT {{filled col_a}} THEN 'blank'
            WHEN marker IS NULL THEN 'header'
            WHEN col_a IN ('Orders on day:', 'Orders in week:') THEN 'footer'
            ELSE 'data' END AS row_role,
       marker_row,
       lower(regexp_extract(marker, '^(Day|Week)')) AS block_kind,
       nullif({{trimmed rest}}, '') AS block_label
FROM (SELECT *, regexp_replace(marker, '^(Day|Week): ', '') AS rest FROM marked)
