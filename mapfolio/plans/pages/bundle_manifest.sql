WITH {sightings}, {current_pages}
SELECT
    folder, perimeter_id, perimeter_id || theme || '.pdf' AS bundle_name,
    list(file_name ORDER BY file_name) AS files, count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM current_pages
GROUP BY ALL
