WITH {outlines}, {sound_communes}
SELECT
    commune_code AS perimeter_id, xmin, ymin, xmax, ymax,
    (xmin + xmax) / 2 AS centre_x, (ymin + ymax) / 2 AS centre_y,
    width > 5425 OR height > 4078.125 AS oversize,
    if(oversize, floor(height / 4078.125) + 1, 1)::INT AS row_count,
    if(oversize, floor(width / 5425) + 1, 1)::INT AS max_cols
FROM sound_communes
