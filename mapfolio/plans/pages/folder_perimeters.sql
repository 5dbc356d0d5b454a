WITH {sightings}, {current_pages}
SELECT DISTINCT folder, perimeter_id FROM current_pages
