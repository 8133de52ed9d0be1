-- The shop, the role and the day of each downloaded workbook.
WITH workbooks AS (
    SELECT *,
           split_part(split_part(file_name, '_', 2), '-', 1) AS piece,
           CASE piece WHEN '' THEN 'unknown' WHEN 'probabolt' THEN 'csigarix' WHEN 'regidongo' THEN 'dongorix'
                ELSE piece END AS shop,
           csv_text IS NULL OR regexp_matches(file_name, '^(day|year)-') OR lower(file_name) = 'daily-summary.xlsx'
               AS skipped
    FROM export_files
    WHERE ends_with(lower(file_name), '.xlsx')
), ranked AS (
    SELECT *,
           row_number() OVER (run ORDER BY size_bytes DESC, file_id DESC) AS by_size,
           row_number() OVER (run ORDER BY modified_at DESC, file_id DESC) - 1 AS by_age
    FROM workbooks
    WINDOW run AS (PARTITION BY shop, run_at, skipped)
)
SELECT file_id, shop, run_at,
       CASE WHEN skipped THEN 'skipped' WHEN by_size = 1 THEN 'year' ELSE 'day' END AS file_role,
       if(file_role = 'day', run_at::DATE + (1 - by_age)::INT, NULL) AS file_day
FROM ranked
