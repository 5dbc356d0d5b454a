WITH {sightings}
SELECT
    folder, to_timestamp(floor(epoch(modified_at) / 3600) * 3600) AS hour_start,
    count(*) AS exports, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (NOT intact) AS damaged,
    count(*) FILTER (epoch_us(listed_at) - epoch_us(modified_at) > 3600000000) AS late,
    count(DISTINCT full_id) AS perimeters
FROM sightings
GROUP BY ALL
