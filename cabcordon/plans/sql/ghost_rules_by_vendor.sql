SELECT taxi_type, vendor_id, count(*) AS trips, count(*) FILTER (too_fast) AS too_fast,
    count(*) FILTER (short_expensive) AS short_expensive, count(*) FILTER (no_distance) AS no_distance,
    count(*) FILTER (is_ghost) AS ghosts, ghosts / count(*) AS ghost_rate
FROM trips WHERE year >= 2023 GROUP BY taxi_type, vendor_id
