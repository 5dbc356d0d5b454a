WITH {outlines}, {sheets}
SELECT
    gid, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, point_no::INT AS point_no,
    (p.x - frame_xmin) / 25 AS x_mm, (p.y - frame_ymin) / 25 AS y_mm,
    p.x BETWEEN frame_xmin AND frame_xmax AND p.y BETWEEN frame_ymin AND frame_ymax AS on_page
FROM (
    SELECT *, unnest(ring) AS p, generate_subscripts(ring, 1) AS point_no
    FROM (
        SELECT *, unnest(part) AS ring, generate_subscripts(part, 1) AS ring_no
        FROM (
            SELECT *, unnest(geom) AS part, generate_subscripts(geom, 1) AS polygon_no FROM sheets
        )
    )
)
