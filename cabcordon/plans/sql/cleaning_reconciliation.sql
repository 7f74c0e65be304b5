SELECT taxi_type, source_file, count(*) AS raw_rows,
    count(*) FILTER (pickup_time IS NULL) AS no_pickup,
    count(*) FILTER (year < 2023) AS before_2023,
    count(*) FILTER (year >= 2023 AND is_ghost) AS ghost,
    count(*) FILTER (year >= 2023 AND NOT is_ghost) AS clean,
    count(*) FILTER (year >= 2023 AND is_ghost IS NULL) AS undecided
FROM trips GROUP BY ALL
