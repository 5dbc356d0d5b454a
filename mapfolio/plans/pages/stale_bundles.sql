WITH {sightings}, {current_pages}, {outlines}, {deciding_changes}
SELECT
    folder, perimeter_id, if(change_kind = 'delete', 'withdraw', 'reprint') AS action,
    change_id, effective_at, count(*) AS file_count,
    count(*) FILTER (modified_at < effective_at) AS stale_files
FROM current_pages p JOIN deciding_changes ON commune_code = perimeter_id
WHERE p.region_code IS NOT NULL
GROUP BY ALL
HAVING action = 'withdraw' OR stale_files > 0
