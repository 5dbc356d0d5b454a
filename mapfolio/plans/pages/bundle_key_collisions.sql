WITH {sightings}, {current_pages}
SELECT folder, perimeter_id, full_id, count(*) AS file_count, count(*) OVER bundle AS ids_in_bundle
FROM current_pages
WHERE sheet_number IS NOT NULL
GROUP BY folder, perimeter_id, full_id
WINDOW bundle AS (PARTITION BY folder, perimeter_id)
QUALIFY bool_or(full_id <> perimeter_id) OVER bundle
