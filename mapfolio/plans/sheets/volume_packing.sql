WITH RECURSIVE entries AS (
    SELECT
        region_code, commune_code, count(DISTINCT num) AS pages,
        row_number() OVER (PARTITION BY region_code ORDER BY commune_code) AS place
    FROM communes JOIN stored_sheets ON perimeter_id = commune_code
    GROUP BY region_code, commune_code
),
packed AS (
    SELECT *, 1::BIGINT AS volume_no, pages AS filled FROM entries WHERE place = 1
    UNION ALL
    SELECT
        e.*, volume_no + if(filled + e.pages > 200, 1, 0),
        e.pages + if(filled + e.pages > 200, 0, filled)
    FROM packed p
    JOIN entries e ON e.region_code IS NOT DISTINCT FROM p.region_code AND e.place = p.place + 1
)
SELECT
    region_code, volume_no, min(commune_code) AS first_code, max(commune_code) AS last_code,
    count(*) AS commune_count, sum(pages)::BIGINT AS page_count
FROM packed
GROUP BY ALL
