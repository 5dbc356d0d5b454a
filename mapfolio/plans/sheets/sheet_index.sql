WITH {outlines}, {sheets}
SELECT
    gid, perimeter_id, num, max(num) OVER (PARTITION BY perimeter_id) AS sheet_count, commune_name,
    commune_name || ' (' || num || '/' || sheet_count || ')' AS title,
    perimeter_id || '_' || num || '.pdf' AS file_name,
    frame_xmin, frame_ymin, frame_xmax, frame_ymax
FROM sheets LEFT JOIN communes ON commune_code = perimeter_id
