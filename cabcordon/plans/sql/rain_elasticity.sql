SELECT taxi_type, year, count(*) AS days, count(*) FILTER (precipitation > 0) AS rainy_days,
    avg(n) FILTER (precipitation > 0) AS avg_trips_rainy, avg(n) FILTER (precipitation <= 0) AS avg_trips_dry,
    if(count(DISTINCT n) > 1 AND count(DISTINCT precipitation) > 1, corr(n, precipitation), NULL) AS correlation,
    if(count(DISTINCT precipitation) > 1, regr_slope(n, precipitation), NULL) AS trips_per_mm
FROM (SELECT taxi_type, year, trip_date, count(*) AS n FROM clean GROUP BY ALL) JOIN daily_weather USING (trip_date)
WHERE precipitation IS NOT NULL
GROUP BY ALL
