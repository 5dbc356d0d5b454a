WITH {outlines}
SELECT source AS layer_name, id AS perimeter_id, status, coalesce(len(points), 0) AS points
FROM outlines
WHERE source IN ('communes', 'departments')
