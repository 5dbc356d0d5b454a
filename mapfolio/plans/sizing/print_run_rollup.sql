WITH {outlines}, {edges}, {cut_edges}, {sheet_counts}
SELECT
    CASE grouping(region_code, department_code)
        WHEN 0 THEN 'department' WHEN 1 THEN 'region' ELSE 'all'
    END AS tier,
    region_code, department_code, count(*) AS commune_count, count(*) - count(sheets) AS unsound,
    count(*) FILTER (sheets = 1) AS single_sheet, count(*) FILTER (sheets >= 10) AS ten_or_more,
    coalesce(sum(sheets), 0)::BIGINT AS sheets, coalesce(max(sheets), 0) AS max_sheets
FROM communes LEFT JOIN sheet_counts ON cut = commune_code
GROUP BY ROLLUP (region_code, department_code)
