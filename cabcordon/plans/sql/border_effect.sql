SELECT dropoff_loc, count(*) FILTER (year = 2024) AS trips_2024, count(*) FILTER (year = 2025) AS trips_2025,
    100 * (trips_2025 - trips_2024) / nullif(trips_2024, 0) AS percent_change
FROM clean JOIN zone_lookup ON dropoff_loc = locationid
WHERE borough = 'Manhattan' AND NOT ends_inside AND year IN (2024, 2025)
GROUP BY dropoff_loc
