WITH {outlines}, {edges}, {areas}, {sheets}, {framed_cells},
boxed_edges AS (
    SELECT id AS k, * FROM framed_cells JOIN edges ON source = 'communes' AND id = perimeter_id
),
{inside_areas}
SELECT
    id AS commune_code, (SELECT count(*) FROM stored_sheets WHERE perimeter_id = id) AS frames,
    area_m2, coalesce(inside_m2, 0) AS covered_m2, area_m2 - covered_m2 > 1 AS has_gap
FROM areas LEFT JOIN inside_areas ON k = id
WHERE source = 'communes'
