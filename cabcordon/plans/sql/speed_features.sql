SELECT taxi_type, pickup_time, pickup_loc, weekday, hour, if(secs > 0, trip_distance / (secs / 3600), NULL) AS speed_mph
FROM clean WHERE starts_inside
