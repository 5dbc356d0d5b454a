WITH {outlines}, {edges}, {areas}, {sheets}
SELECT
    gid, perimeter_id, num, 'MultiPolygon' AS geometry_type,
    len(geom)::INT AS polygons, len(rings)::INT AS rings, len(points) AS points,
    xmin, ymin, xmax, ymax, area_m2 AS signed_area_m2
FROM sheets JOIN areas USING (source, id)
