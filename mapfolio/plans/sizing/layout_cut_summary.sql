WITH {outlines}, {sound_communes}, {valid_layouts},
sized AS (
    SELECT
        layout_id, w AS ground_width, h AS ground_height,
        (SELECT count(*) FROM sound_communes) - count(width) AS fitting, count(width) AS oversize,
        max(floor(height / h) + 1)::INT AS max_rows, max(floor(width / w) + 1)::INT AS max_cols,
        max(width) + 10 AS band_width
    FROM valid_layouts LEFT JOIN sound_communes ON width > w OR height > h
    GROUP BY layout_id, w, h
)
SELECT layout_id, ground_width IS NOT NULL AS is_valid, sized.* EXCLUDE (layout_id)
FROM layouts LEFT JOIN sized USING (layout_id)
