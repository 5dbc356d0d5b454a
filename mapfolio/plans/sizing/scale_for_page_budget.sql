WITH {outlines}, {edges}, {sound_communes},
trials AS (
    SELECT commune_code AS id, unnest(generate_series(
        25000, 30000 + ceil(greatest(width / 217, height / 163.125) * 1000)::BIGINT, 5000
    )) AS s
    FROM sound_communes
),
cut_edges AS (
    SELECT struct_pack(id, s) AS cut, 217 * s / 1000 AS w, 163.125::DOUBLE * s / 1000 AS h, *
    FROM trials JOIN edges USING (id)
    WHERE source = 'communes'
),
{sheet_counts}
SELECT
    cut.id AS commune_code, min(cut.s) FILTER (sheets <= 4) AS map_scale,
    arg_min(sheets, cut.s) FILTER (sheets <= 4) AS sheets, arg_min(sheets, cut.s) AS base_sheets
FROM sheet_counts
GROUP BY cut.id
