WITH {outlines}, {sheets}, {framed_cells},
extents AS (
    SELECT
        perimeter_id, count(*) AS sheets,
        min(frame_xmin) AS xmin, min(frame_ymin) AS ymin,
        max(frame_xmax) AS xmax, max(frame_ymax) AS ymax
    FROM sheets
    GROUP BY perimeter_id
),
framed AS (
    SELECT perimeter_id, sum((east - west) * (north - south)) AS framed_m2
    FROM framed_cells
    GROUP BY perimeter_id
)
SELECT
    e.*, (xmin + xmax) / 2 AS centre_x, (ymin + ymax) / 2 AS centre_y, framed_m2,
    25000 * ceil(greatest(xmax - xmin, ymax - ymin) / 1250)::BIGINT AS inset_scale
FROM extents e JOIN framed USING (perimeter_id)
