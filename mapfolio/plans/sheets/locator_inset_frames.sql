WITH {outlines}, {sheets},
insets AS (
    SELECT
        perimeter_id,
        (min(frame_xmin) + max(frame_xmax)) / 2 AS centre_x,
        (min(frame_ymin) + max(frame_ymax)) / 2 AS centre_y,
        greatest(max(frame_xmax) - min(frame_xmin), max(frame_ymax) - min(frame_ymin)) AS side_m,
        25000 * ceil(side_m / 1250)::BIGINT AS inset_scale
    FROM sheets
    GROUP BY perimeter_id
)
SELECT
    gid, perimeter_id, num, inset_scale,
    25 + (frame_xmin - centre_x) * (1000 / inset_scale) AS xmin_mm,
    25 + (frame_ymin - centre_y) * (1000 / inset_scale) AS ymin_mm,
    25 + (frame_xmax - centre_x) * (1000 / inset_scale) AS xmax_mm,
    25 + (frame_ymax - centre_y) * (1000 / inset_scale) AS ymax_mm
FROM sheets JOIN insets USING (perimeter_id)
