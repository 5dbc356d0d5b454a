WITH {sightings},
pauses AS (
    SELECT *, epoch_us(modified_at) - epoch_us(lag(modified_at) OVER in_time) > 600000000 AS opens
    FROM sightings
    WINDOW in_time AS (PARTITION BY folder ORDER BY modified_at, listing_id)
),
runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY folder ORDER BY modified_at) AS run
    FROM pauses
)
SELECT
    folder, min(modified_at) AS run_start, max(modified_at) AS run_end,
    count(*) AS exports, sum(size_bytes)::BIGINT AS total_bytes
FROM runs
GROUP BY folder, run
