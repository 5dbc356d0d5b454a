WITH {outlines}, {sound_communes}, {valid_layouts}
SELECT
    commune_code, count(layout_id) OVER own AS fitting_layouts, layout_id, map_scale,
    greatest(width * 1000 / 217, height * 1000 / 163.125) AS needed_scale
FROM sound_communes LEFT JOIN valid_layouts ON width <= w AND height <= h
WINDOW own AS (PARTITION BY commune_code)
QUALIFY row_number() OVER (own ORDER BY map_scale, width_mm * height_mm, layout_id) = 1
