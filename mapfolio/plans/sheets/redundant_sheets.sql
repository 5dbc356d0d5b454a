WITH {outlines}, {edges}, {areas}, {sheets}
SELECT
    s.gid, s.perimeter_id, s.num, area_m2 / (5675 * 4328.125) AS fill_ratio,
    fill_ratio < 0.01 AS sliver, count(other.gid) AS shown_on, min(other.gid) AS shown_on_gid
FROM sheets s
JOIN areas USING (source, id)
LEFT JOIN sheets other ON other.perimeter_id = s.perimeter_id AND other.gid <> s.gid
    AND s.xmin >= other.frame_xmin AND s.xmax <= other.frame_xmax
    AND s.ymin >= other.frame_ymin AND s.ymax <= other.frame_ymax
GROUP BY s.gid, s.perimeter_id, s.num, area_m2
HAVING sliver OR shown_on > 0
