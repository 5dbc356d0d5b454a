-- Each sighting of a file with a page's ending, once.
SELECT DISTINCT ON (listing_id)
    *,
    coalesce(file_bytes[:5] = '%PDF-'::BLOB AND file_bytes[-6:] = '%%EOF\x0A'::BLOB, false)
        AS intact,
    if(contains(file_name, '_'), regexp_replace(file_name, '_[^_]*$', ''), NULL) AS full_id,
    try_cast(regexp_extract(file_name, '_([0-9]{1,18})\.pdf$', 1) AS BIGINT) AS sheet_number
FROM page_files
WHERE ends_with(file_name, '.pdf')
