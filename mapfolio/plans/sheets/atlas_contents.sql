WITH entries AS (
    SELECT
        commune_code, region_code, lower(strip_accents(trim(commune_name, ' '))) AS sort_name,
        count(DISTINCT num) AS page_count
    FROM communes JOIN stored_sheets ON perimeter_id = commune_code
    GROUP BY ALL
)
SELECT
    commune_code, region_code, sort_name, row_number() OVER book AS entry_no, page_count,
    (sum(page_count) OVER book - page_count + 1)::BIGINT AS first_page,
    (sum(page_count) OVER book)::BIGINT AS last_page
FROM entries
WINDOW book AS (PARTITION BY region_code ORDER BY sort_name NULLS LAST, commune_code)
