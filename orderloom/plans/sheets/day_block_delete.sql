-- The sheets without their first block of the day before the default run date.
WITH starts AS (
    SELECT book_id, sheet_name, min(row_no) AS first_row FROM sheet_rows WHERE col_a = 'Day: 2025.10.14'
    GROUP BY ALL
), bounds AS (
    SELECT book_id, sheet_name, first_row,
           min(row_no) FILTER (row_no > first_row AND starts_with(col_a, 'Day: ')) AS next_row
    FROM starts JOIN sheet_rows USING (book_id, sheet_name)
    GROUP BY ALL
), marked AS (
    SELECT *, coalesce(row_no >= first_row, false) AND coalesce(row_no < next_row, true) AS removed
    FROM sheet_rows LEFT JOIN bounds USING (book_id, sheet_name)
)
SELECT book_id, sheet_name, row_no,
       row_no - count(*) FILTER (removed) OVER (PARTITION BY book_id, sheet_name ORDER BY row_no) AS new_row_no,
       col_a
FROM marked
QUALIFY NOT removed
