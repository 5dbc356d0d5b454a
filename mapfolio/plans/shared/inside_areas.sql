-- The area within a box, per k, from boxed_edges (k, west, south, east, north and an edge).
SELECT k, sum(sense * (yb - ya) * CASE
    WHEN abs(xb - xa) < 1e-9 OR least(xa, xb) >= w OR greatest(xa, xb) <= 0 THEN (ca + cb) / 2
    ELSE ((cb - ca) * (cb + ca) / 2 + w * (greatest(xb, w) - greatest(xa, w))) / (xb - xa)
END) AS inside_m2
FROM (
    SELECT
        k, sense, east - west AS w,
        least(greatest(y0, south), north) AS ya,
        least(greatest(y1, south), north) AS yb,
        x0 - west + (ya - y0) * (x1 - x0) / (y1 - y0) AS xa,
        x0 - west + (yb - y0) * (x1 - x0) / (y1 - y0) AS xb,
        least(greatest(xa, 0), w) AS ca,
        least(greatest(xb, 0), w) AS cb
    FROM boxed_edges
    WHERE y0 <> y1
)
GROUP BY k
