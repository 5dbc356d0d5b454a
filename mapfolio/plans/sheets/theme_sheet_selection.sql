WITH {outlines}, {edges}, {sheets}, {sites_inside}
SELECT
    theme, gid, perimeter_id, count(*) AS sites,
    row_number() OVER (PARTITION BY theme, perimeter_id ORDER BY num, gid) AS theme_num,
    count(*) OVER (PARTITION BY theme, perimeter_id) AS theme_sheets
FROM sites_inside JOIN theme_sites USING (site_id) JOIN sheets USING (source, id)
WHERE theme IS NOT NULL
GROUP BY theme, gid, perimeter_id, num
