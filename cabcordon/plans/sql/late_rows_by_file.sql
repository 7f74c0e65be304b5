SELECT taxi_type, period, date_diff('month', month, (period || '-01')::TIMESTAMP) AS months_late, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, period) AS share
FROM trips GROUP BY taxi_type, period, months_late
