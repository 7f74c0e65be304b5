SELECT grouping(taxi_type, year, borough)::INT AS totals, taxi_type, year, borough, count(*) AS trips,
    sum(total_amount) AS revenue, sum(congestion_surcharge) AS congestion_revenue, avg(trip_distance) AS avg_distance
FROM clean LEFT JOIN zone_lookup ON pickup_loc = locationid
GROUP BY CUBE (taxi_type, year, borough) HAVING count(*) > 0
