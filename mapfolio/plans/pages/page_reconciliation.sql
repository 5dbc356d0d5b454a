WITH {sightings}, {current_pages}, {expected_pages}
SELECT
    folder, file_name,
    CASE
        WHEN gid IS NULL THEN 'unexpected'
        WHEN listing_id IS NULL THEN 'missing'
        WHEN intact THEN 'ok'
        ELSE 'damaged'
    END AS status,
    gid, listing_id
FROM expected_pages
FULL JOIN (SELECT * FROM current_pages WHERE region_code IS NOT NULL) USING (folder, file_name)
