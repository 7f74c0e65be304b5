WITH years AS (
    SELECT year(month) AS year, sum(total_trips)::BIGINT AS trips, coalesce(sum(total_revenue), 0) AS revenue,
        avg(avg_duration_minutes) AS duration
    FROM ${monthly_kpis} GROUP BY ALL
)
SELECT a.trips AS trips_2024, b.trips AS trips_2025, 100 * (b.trips - a.trips) / a.trips AS trips_change_pct,
    a.revenue AS revenue_2024, b.revenue AS revenue_2025,
    100 * (b.revenue - a.revenue) / nullif(a.revenue, 0) AS revenue_change_pct,
    a.duration AS duration_2024, b.duration AS duration_2025, b.duration - a.duration AS duration_change
FROM years a JOIN years b ON a.year = 2024 AND b.year = a.year + 1
