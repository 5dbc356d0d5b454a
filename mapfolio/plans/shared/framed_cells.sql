-- The union of each perimeter's frames: the cells between all frame edges that lie in some frame.
WITH xs AS (
    SELECT perimeter_id, x AS west, lead(x) OVER (PARTITION BY perimeter_id ORDER BY x) AS east
    FROM (SELECT DISTINCT perimeter_id, unnest([frame_xmin, frame_xmax]) AS x FROM sheets)
),
ys AS (
    SELECT perimeter_id, y AS south, lead(y) OVER (PARTITION BY perimeter_id ORDER BY y) AS north
    FROM (SELECT DISTINCT perimeter_id, unnest([frame_ymin, frame_ymax]) AS y FROM sheets)
)
SELECT DISTINCT s.perimeter_id, west, south, east, north
FROM sheets s
JOIN xs ON xs.perimeter_id = s.perimeter_id AND west >= frame_xmin AND east <= frame_xmax
JOIN ys ON ys.perimeter_id = s.perimeter_id AND south >= frame_ymin AND north <= frame_ymax
