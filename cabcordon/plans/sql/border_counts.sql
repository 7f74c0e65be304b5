SELECT dropoff_loc, year, count(*) AS trips
FROM clean JOIN zone_lookup ON dropoff_loc = locationid
WHERE borough = 'Manhattan' AND NOT ends_inside AND year IN (2024, 2025)
GROUP BY ALL
