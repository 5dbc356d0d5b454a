-- The latest version of each page file in the export folders.
SELECT s.*, theme, region_code, left(file_name, id_length) AS perimeter_id
FROM sightings s JOIN export_folders USING (folder)
QUALIFY row_number() OVER (
    PARTITION BY folder, file_name ORDER BY modified_at DESC, listing_id DESC
) = 1
