SELECT coalesce(sum(total_trips), 0)::BIGINT AS total_trips, coalesce(sum(total_revenue), 0) AS total_revenue,
    coalesce(sum(congestion_revenue), 0) AS congestion_revenue, avg(avg_distance) AS avg_distance
FROM ${monthly_kpis} WHERE year(month) = 2025
