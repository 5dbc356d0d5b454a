WITH {outlines}, {edges}, {areas}, {sheets}
SELECT
    gid, perimeter_id, num, srid, 'MultiPolygon' AS geometry_type,
    (9 + 9 * len(geom) + 4 * len(rings) + 16 * len(points))::INT AS wkb_bytes,
    xmin, ymin, xmax, ymax, area_m2
FROM sheets JOIN areas USING (source, id)
