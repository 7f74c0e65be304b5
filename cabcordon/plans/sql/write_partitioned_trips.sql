SELECT taxi_type, strftime(month, '%Y-%m') AS pickup_month, count(*) AS trips, min(pickup_time) AS first_pickup,
    max(pickup_time) AS last_pickup, sum(total_amount) AS total_revenue
FROM clean GROUP BY ALL
