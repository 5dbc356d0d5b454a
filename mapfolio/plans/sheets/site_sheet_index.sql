WITH {outlines}, {edges}, {sheets}, {sites_inside},
homes AS (
    SELECT site_id, min(id) AS commune_code FROM sites_inside WHERE source = 'communes' GROUP BY ALL
)
SELECT
    site_id, commune_code, gid, num, (x - frame_xmin) / 25 AS x_mm, (y - frame_ymin) / 25 AS y_mm
FROM theme_sites
LEFT JOIN homes USING (site_id)
LEFT JOIN sheets ON perimeter_id = commune_code
    AND x BETWEEN frame_xmin AND frame_xmax AND y BETWEEN frame_ymin AND frame_ymax
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY (x - cx) ^ 2 + (y - cy) ^ 2, gid) = 1
