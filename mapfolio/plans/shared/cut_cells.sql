-- All cells of the centred cut, from cut_edges (cut, the sheet size w and h, and an edge).
WITH boxes AS (
    SELECT
        cut, w, h, min(y0) AS low, max(y0) AS high,
        max(x0) - min(x0) > w OR high - low > h AS oversize,
        if(oversize, floor((high - low) / h) + 1, 1)::INT AS n
    FROM cut_edges
    GROUP BY cut, w, h
),
bands AS (
    SELECT
        cut, w, oversize, i::INT AS band_row,
        (low + high) / 2 + (i - 1 - n / 2) * h AS south,
        (low + high) / 2 + (i - n / 2) * h AS north
    FROM (SELECT *, unnest(generate_series(1, n)) AS i FROM boxes)
),
strips AS (
    SELECT
        cut, w, oversize, band_row, south, north, (min(x) + max(x)) / 2 AS middle,
        if(max(x) - min(x) > w, floor((max(x) - min(x)) / w) + 1, 1)::INT AS m
    FROM (
        SELECT b.*, unnest(if(y0 = y1, [x0, x1], [
            x0 + (least(greatest(y, south), north) - y0) * (x1 - x0) / (y1 - y0) FOR y IN [y0, y1]
        ])) AS x
        FROM bands b JOIN cut_edges e ON e.cut = b.cut
        WHERE greatest(y0, y1) >= south AND least(y0, y1) <= north
    )
    GROUP BY cut, w, oversize, band_row, south, north
)
SELECT
    cut, band_row, j::INT AS band_col, south, north,
    middle + (j - 1 - m / 2) * w AS west, middle + (j - m / 2) * w AS east,
    CASE WHEN m > 1 THEN 'cell' WHEN oversize THEN 'strip' ELSE 'whole' END AS origin
FROM (SELECT *, unnest(generate_series(1, m)) AS j FROM strips)
