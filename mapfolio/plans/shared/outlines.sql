-- Every outline of the layers, the change feed and the stored grid, vetted and measured.
SELECT
    *,
    CASE
        WHEN coalesce(len(geom), 0) = 0 THEN 'no_geometry'
        WHEN srid IS DISTINCT FROM 2154 THEN 'wrong_srid'
        WHEN len([p FOR p IN geom IF coalesce(len(p), 0) = 0]) > 0
            OR len([r FOR r IN rings IF r IS NULL]) > 0
            OR len([p FOR p IN points IF p.x IS NULL OR p.y IS NULL]) > 0 THEN 'missing_element'
        WHEN len([p FOR p IN points IF NOT (isfinite(p.x) AND isfinite(p.y))]) > 0 THEN 'not_finite'
        WHEN len([r FOR r IN rings IF len(r) < 4]) > 0 THEN 'short_ring'
        WHEN len([r FOR r IN rings IF r[1] <> r[-1]]) > 0 THEN 'open_ring'
        ELSE 'sound'
    END AS status,
    list_min([p.x FOR p IN points]) AS xmin,
    list_min([p.y FOR p IN points]) AS ymin,
    list_max([p.x FOR p IN points]) AS xmax,
    list_max([p.y FOR p IN points]) AS ymax
FROM (
    SELECT *, flatten(geom) AS rings, flatten(flatten(geom)) AS points
    FROM (
        SELECT 'communes' AS source, commune_code AS id, srid, geom FROM communes
        UNION ALL SELECT 'departments', department_code, srid, geom FROM departments
        UNION ALL SELECT DISTINCT 'changes', change_id::VARCHAR, srid, geom FROM commune_changes
        UNION ALL SELECT 'sheets', gid::VARCHAR, 2154, geom FROM stored_sheets
    )
)
