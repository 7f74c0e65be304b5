SELECT taxi_type, year, count(*) AS trips
FROM trips ANTI JOIN zone_ids ON pickup_loc = locationid
WHERE dropoff_loc IN (FROM zone_ids) AND year IN (2024, 2025) AND quarter(pickup_time) = 1
GROUP BY ALL
