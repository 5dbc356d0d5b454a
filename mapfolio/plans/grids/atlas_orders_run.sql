WITH {outlines}, {edges}, {areas}, {valid_layouts},
filters (layer_name, filter_column) AS (
    SELECT 'communes', unnest(['commune_code', 'region_code', 'department_code', 'grouping_code'])
    UNION ALL SELECT 'departments', unnest(['department_code', 'region_code'])
),
offers AS (
    UNPIVOT (
        SELECT 'communes' AS layer_name, commune_code AS id, COLUMNS('_code$') FROM communes
        UNION ALL BY NAME
        SELECT 'departments' AS layer_name, department_code AS id, COLUMNS('_code$')
        FROM departments
    ) ON COLUMNS('_code$') INTO NAME filter_column VALUE filter_value
),
covered AS (
    SELECT order_id, layer_name AS source, id, w, h, [layer_name, id, layout_id::VARCHAR] AS cut
    FROM atlas_orders
    JOIN offers USING (layer_name, filter_column, filter_value)
    JOIN valid_layouts USING (layout_id)
),
cut_edges AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (order_id) FROM covered) JOIN edges USING (source, id)
),
{sheet_counts},
totals AS (
    SELECT order_id, count(*) AS n, sum(sheets) AS total, max(sheets) AS most, sum(area_m2) AS m2
    FROM covered JOIN sheet_counts USING (cut) JOIN areas USING (source, id)
    GROUP BY order_id
)
SELECT
    order_id,
    CASE
        WHEN coalesce(o.layer_name, '') NOT IN ('communes', 'departments') THEN 'bad_layer'
        WHEN f.filter_column IS NULL OR filter_value IS NULL THEN 'bad_filter'
        WHEN w IS NULL THEN 'bad_layout'
        WHEN n IS NULL THEN 'empty'
        ELSE 'built'
    END AS status,
    coalesce(n, 0) AS perimeters, coalesce(total, 0)::BIGINT AS sheets,
    coalesce(most, 0) AS max_sheets, coalesce(m2, 0) AS area_m2
FROM atlas_orders o
LEFT JOIN filters f USING (layer_name, filter_column)
LEFT JOIN valid_layouts USING (layout_id)
LEFT JOIN totals USING (order_id)
