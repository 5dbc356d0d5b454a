WITH {outlines}, {edges}, {cut_edges}, {sheet_counts},
titled AS (
    SELECT
        cut, cut || '_' || num || '.pdf' AS file_name,
        commune_name || ' (' || num || '/' || sheets || ')' AS title
    FROM (SELECT *, unnest(generate_series(1, sheets)) AS num FROM sheet_counts)
    JOIN communes ON commune_code = cut
)
SELECT
    cut AS perimeter_id, cut || 'Territoire.pdf' AS bundle_name, count(*) AS page_count,
    list(file_name ORDER BY file_name) AS files, list(title ORDER BY file_name) AS titles
FROM titled
GROUP BY cut
