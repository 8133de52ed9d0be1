-- The week labels on each month sheet.
SELECT book_id, sheet_name AS batch_month, block_label AS batch_label, count(*) AS blocks
FROM {{blocks_from_markers}}
WHERE row_role = 'marker' AND block_kind = 'week' AND block_label IS NOT NULL
  AND regexp_full_match(sheet_name, '[0-9]{4}-[0-9]{2}')
GROUP BY ALL
