-- Each site with each sound outline that contains it, borders included.
WITH near AS MATERIALIZED (
    SELECT site_id, x, y, source, id
    FROM theme_sites JOIN outlines ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
)
SELECT site_id, source, id
FROM (
    SELECT
        site_id, source, id,
        (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0) AS side,
        side = 0 AND (x - x0) * (x - x1) <= 0 AND (y - y0) * (y - y1) <= 0 AS on_border,
        CASE
            WHEN y0 <= y AND y1 > y AND side > 0 THEN sense
            WHEN y0 > y AND y1 <= y AND side < 0 THEN -sense
            ELSE 0
        END AS winding
    FROM near JOIN edges USING (source, id)
)
GROUP BY ALL
HAVING bool_or(on_border) OR sum(winding) <> 0
