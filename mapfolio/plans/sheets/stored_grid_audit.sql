WITH {outlines}, {edges}, {areas}, {sheets},
counted AS (
    SELECT
        perimeter_id, count(*) AS sheets, max(num) AS max_num,
        max(num) - count(DISTINCT num) AS missing_nums,
        count(DISTINCT num) FILTER (uses > 1) AS repeated_nums,
        count(*) FILTER (xmax - xmin > 5425 OR ymax - ymin > 4078.125) AS oversize_sheets,
        sum(area_m2) AS sheet_m2
    FROM (SELECT *, count(*) OVER (PARTITION BY perimeter_id, num) AS uses FROM sheets)
    JOIN areas USING (source, id)
    GROUP BY perimeter_id
)
SELECT
    counted.* EXCLUDE (sheet_m2), commune_code IS NULL AS orphan, sheet_m2 / area_m2 AS area_ratio,
    missing_nums + repeated_nums + oversize_sheets = 0 AND NOT orphan AS passed
FROM counted
LEFT JOIN communes ON commune_code = perimeter_id
LEFT JOIN areas ON source = 'communes' AND id = perimeter_id
