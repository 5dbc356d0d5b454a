SELECT
    gid, perimeter_id, num,
    row_number() OVER (ORDER BY perimeter_id, num, gid) AS new_gid,
    row_number() OVER (PARTITION BY perimeter_id ORDER BY num, gid) AS new_num,
    perimeter_id || '_' || new_num || '.pdf' AS new_file_name,
    new_num <> num AS renamed
FROM (SELECT min(gid) AS gid, perimeter_id, num FROM stored_sheets GROUP BY perimeter_id, num, geom)
