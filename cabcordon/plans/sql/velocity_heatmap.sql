SELECT weekday, hour, avg(avg_speed_mph) AS avg_speed FROM zone_speeds GROUP BY ALL
