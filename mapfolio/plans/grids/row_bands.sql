WITH {outlines}, {sound_communes},
stacks AS (
    SELECT
        commune_code, (xmin + xmax) / 2 AS cx, (ymin + ymax) / 2 AS cy,
        floor(height / 4078.125)::INT + 1 AS n, max(width) OVER () + 10 AS band_width
    FROM sound_communes
    WHERE width > 5425 OR height > 4078.125
)
SELECT
    commune_code AS perimeter_id, i::INT AS band_row, n AS band_count,
    cx - band_width / 2 AS xmin, cy + (i - 1 - n / 2) * 4078.125 AS ymin,
    cx + band_width / 2 AS xmax, cy + (i - n / 2) * 4078.125 AS ymax,
    cx AS stack_x, cy AS stack_y
FROM (SELECT *, unnest(generate_series(1, n)) AS i FROM stacks)
