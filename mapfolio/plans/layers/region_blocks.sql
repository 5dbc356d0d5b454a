WITH RECURSIVE {outlines}, {edges}, {borders}, {sound_communes},
links AS (
    SELECT b.commune_code AS a, neighbour_code AS b
    FROM borders b
    JOIN communes own USING (commune_code)
    JOIN communes other ON other.commune_code = neighbour_code
    WHERE own.region_code = other.region_code
),
reached (origin, commune_code) AS (
    SELECT commune_code, commune_code FROM sound_communes
    UNION
    SELECT origin, b FROM reached JOIN links ON a = commune_code WHERE b > origin
),
blocks AS (SELECT commune_code, min(origin) AS block_code FROM reached GROUP BY commune_code)
SELECT
    commune_code, region_code, block_code, count(*) OVER block AS block_size,
    min(xmin) OVER block AS xmin, min(ymin) OVER block AS ymin,
    max(xmax) OVER block AS xmax, max(ymax) OVER block AS ymax
FROM sound_communes JOIN blocks USING (commune_code)
WINDOW block AS (PARTITION BY block_code)
