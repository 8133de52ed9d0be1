-- The weeks that each book lacks on its month sheets on the default run date.
WITH weeks AS (
    SELECT unnest(list(DISTINCT strftime(day, '%Y-%m'))) AS batch_month,
           strftime(min(day), '%Y.%m.%d-') || strftime(max(day), '%Y.%m.%d') AS batch_label,
           strftime(min(day), '%Y-%m-%dT00:00:00') AS fetch_from,
           strftime(max(day), '%Y-%m-%dT23:59:59') AS fetch_to
    FROM generate_series(DATE '2025-07-01', DATE '2025-10-15', INTERVAL 1 DAY) days(day)
    GROUP BY date_trunc('week', day)
), due AS (
    SELECT book_id, unnest((SELECT list(weeks) FROM weeks), recursive := true)
    FROM (SELECT DISTINCT book_id FROM sheet_rows WHERE regexp_full_match(sheet_name, '[0-9]{4}-[0-9]{2}'))
)
SELECT * FROM due ANTI JOIN {{existing_labels}} USING (book_id, batch_month, batch_label)
