WITH {outlines}, {edges}, {areas}, {deciding_changes}
SELECT
    commune_code, commune_name, region_code, department_code, grouping_code,
    NULL::BIGINT AS change_id, area_m2
FROM communes
ANTI JOIN deciding_changes USING (commune_code)
LEFT JOIN areas ON source = 'communes' AND id = commune_code
UNION ALL
SELECT
    commune_code, d.commune_name, d.region_code, department_code, grouping_code, change_id, area_m2
FROM deciding_changes d
LEFT JOIN communes USING (commune_code)
JOIN areas ON source = 'changes' AND id = change_id::VARCHAR
WHERE change_kind = 'upsert'
