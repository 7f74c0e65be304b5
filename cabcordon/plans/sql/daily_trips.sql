SELECT trip_date, count(*) AS trip_count FROM clean GROUP BY ALL
