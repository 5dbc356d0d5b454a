WITH {outlines}, {edges}, {areas}, {valid_layouts},
cut_edges AS (
    SELECT struct_pack(id, layout_id := l.layout_id) AS cut, l.w, l.h, *
    FROM (SELECT *, unnest((SELECT list(v) FROM valid_layouts v)) AS l FROM edges)
    WHERE source = 'communes'
),
{sheet_counts}
SELECT
    layout_id, count(*) AS perimeters, sum(sheets)::BIGINT AS sheets,
    count(*) FILTER (sheets = 1) AS single_sheet, max(sheets) AS max_sheets,
    sum(area_m2) / sum(sheets * width_mm * height_mm * (map_scale / 1000) ^ 2) AS fill_ratio
FROM sheet_counts
JOIN valid_layouts ON layout_id = cut.layout_id
JOIN areas ON source = 'communes' AND id = cut.id
GROUP BY layout_id
