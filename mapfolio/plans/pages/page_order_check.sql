WITH {sightings}, {current_pages}
SELECT
    folder, file_name, perimeter_id, sheet_number,
    row_number() OVER (bundle ORDER BY file_name) AS name_position,
    row_number() OVER (bundle ORDER BY sheet_number NULLS LAST, file_name) AS number_position,
    name_position <> number_position AS misplaced
FROM current_pages
WINDOW bundle AS (PARTITION BY folder, perimeter_id)
