-- The pages that each region's folder should hold.
SELECT folder, perimeter_id, perimeter_id || '_' || num || '.pdf' AS file_name, min(gid) AS gid
FROM stored_sheets
JOIN communes ON commune_code = perimeter_id
JOIN export_folders USING (region_code)
GROUP BY ALL
