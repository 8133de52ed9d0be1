-- The archive name of each day export.
SELECT file_id, shop, file_day,
       row_number() OVER (PARTITION BY shop, file_day ORDER BY run_at, file_id) - 1 AS repeat_no,
       'day-' || file_day || if(repeat_no = 0, '', '_' || repeat_no) || '.xlsx' AS stored_name
FROM {{export_file_routing}}
WHERE file_role = 'day'
