WITH {outlines}, {edges}, {areas}, {sheets}
SELECT
    region_code, count(*) AS records, count(DISTINCT perimeter_id) AS perimeters,
    min(gid) AS min_gid, max(gid) AS max_gid,
    sum(len(points))::BIGINT AS points, sum(area_m2) AS area_m2,
    min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
FROM sheets JOIN areas USING (source, id) LEFT JOIN communes ON commune_code = perimeter_id
GROUP BY region_code
