WITH {sightings}, {current_pages}
SELECT
    folder, file_name, listing_id, count(*) OVER alike AS copies,
    first_value(listing_id) OVER (alike ORDER BY modified_at, listing_id) AS first_listing_id,
    count(*) OVER (PARTITION BY file_bytes, folder, perimeter_id) > 1 AS same_bundle
FROM current_pages
WHERE intact
WINDOW alike AS (PARTITION BY file_bytes)
QUALIFY copies > 1
