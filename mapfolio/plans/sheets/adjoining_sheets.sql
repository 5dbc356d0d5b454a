WITH {outlines}, {sheets},
pairs AS (
    SELECT
        a.gid, b.gid AS other_gid, perimeter_id, b.num AS other_num,
        b.cx - a.cx AS dx, b.cy - a.cy AS dy
    FROM sheets a JOIN sheets b USING (perimeter_id)
    WHERE a.gid <> b.gid AND abs(dx) < 5675 AND abs(dy) < 4328.125
)
SELECT
    gid, other_gid, perimeter_id, other_num,
    CASE
        WHEN dx = 0 AND dy = 0 THEN 'same'
        WHEN abs(dx) * 4328.125 >= abs(dy) * 5675 THEN if(dx > 0, 'east', 'west')
        ELSE if(dy > 0, 'north', 'south')
    END AS side,
    (5675 - abs(dx)) / 25 AS overlap_x_mm, (4328.125 - abs(dy)) / 25 AS overlap_y_mm,
    overlap_x_mm >= 10 AND overlap_y_mm >= 10 AS enough_overlap
FROM pairs
