-- The stored sheets with their box, and their frame in the standard layout.
SELECT
    gid, perimeter_id, num, o.*,
    (xmin + xmax) / 2 AS cx, (ymin + ymax) / 2 AS cy,
    cx - 2837.5 AS frame_xmin, cy - 2164.0625 AS frame_ymin,
    cx + 2837.5 AS frame_xmax, cy + 2164.0625 AS frame_ymax
FROM stored_sheets JOIN outlines o ON source = 'sheets' AND id = gid::VARCHAR
