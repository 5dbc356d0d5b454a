WITH {sightings}, {expected_pages},
arrivals AS (
    SELECT folder, file_name, min(listed_at) AS arrived_at FROM sightings WHERE intact GROUP BY ALL
)
SELECT
    folder, perimeter_id, count(*) AS expected, count(arrived_at) AS arrived,
    expected = arrived AS ready, if(ready, max(arrived_at), NULL) AS ready_at
FROM expected_pages LEFT JOIN arrivals USING (folder, file_name)
GROUP BY folder, perimeter_id
HAVING arrived > 0
