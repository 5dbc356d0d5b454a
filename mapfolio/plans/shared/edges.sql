-- The edges of sound outlines. sense is 1 where the area lies to their left, else -1.
SELECT
    *,
    sign(sum(swept) OVER (PARTITION BY source, id, polygon_no, ring_no))
        * if(ring_no = 1, 1, -1) AS sense
FROM (
    SELECT
        * EXCLUDE (a, b), a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1,
        ((a.x + b.x) / 2 - xmin) * (b.y - a.y) AS swept
    FROM (
        SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (
            SELECT * EXCLUDE (part), unnest(part) AS ring, generate_subscripts(part, 1) AS ring_no
            FROM (
                SELECT
                    source, id, xmin,
                    unnest(geom) AS part, generate_subscripts(geom, 1) AS polygon_no
                FROM outlines
                WHERE status = 'sound'
            )
        )
    )
    WHERE a <> b
)
