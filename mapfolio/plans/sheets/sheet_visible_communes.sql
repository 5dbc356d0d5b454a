WITH {outlines}, {edges}, {sheets}, {sound_communes},
near AS MATERIALIZED (
    SELECT
        struct_pack(gid, commune_code, perimeter_id) AS k, 'communes' AS source, commune_code AS id,
        frame_xmin AS west, frame_ymin AS south, frame_xmax AS east, frame_ymax AS north
    FROM sheets
    JOIN sound_communes c ON c.xmax > frame_xmin AND c.xmin < frame_xmax
        AND c.ymax > frame_ymin AND c.ymin < frame_ymax
),
boxed_edges AS (SELECT * FROM near JOIN edges USING (source, id)),
{inside_areas}
SELECT
    k.gid, k.commune_code, inside_m2 AS visible_m2, inside_m2 / (5675 * 4328.125) AS frame_share,
    k.commune_code = k.perimeter_id AS is_own
FROM inside_areas
WHERE inside_m2 > 1
