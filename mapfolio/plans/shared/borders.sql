-- Each two communes with the length of their common border, in both directions.
WITH sides AS (
    SELECT
        id, list_sort([[x0, y0], [x1, y1]]) AS ends,
        sqrt((x1 - x0) ^ 2 + (y1 - y0) ^ 2) AS length
    FROM edges
    WHERE source = 'communes'
)
SELECT a.id AS commune_code, b.id AS neighbour_code, sum(a.length) AS border_m
FROM sides a JOIN sides b ON a.ends = b.ends AND a.id <> b.id
GROUP BY ALL
