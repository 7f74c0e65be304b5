WITH published(dataset, numbers) AS (
    SELECT 'imputed_december_2025', [trips, avg_distance, avg_fare, avg_total, avg_surcharge]
    FROM ${impute_missing_december}
    UNION ALL
    SELECT 'unified_trips', [trip_distance, fare, tip_amount, total_amount, congestion_surcharge] FROM ${unify_trips}
    UNION ALL
    SELECT 'audit_log',
        [trip_distance, fare, tip_amount, total_amount, congestion_surcharge, duration_minutes, avg_speed_mph]
    FROM ${ghost_audit_log}
    UNION ALL
    SELECT 'clean_trips',
        [trip_distance, fare, tip_amount, total_amount, congestion_surcharge, duration_minutes, avg_speed_mph]
    FROM ${ghost_trip_filter}
    UNION ALL
    SELECT 'congestion_zone', [0] FROM ${congestion_zone}
    UNION ALL
    SELECT 'leakage_trips',
        [trip_distance, fare, tip_amount, total_amount, congestion_surcharge, duration_minutes, avg_speed_mph]
    FROM ${leakage_audit}
    UNION ALL
    SELECT 'q1_yellow_green', [year, trips] FROM ${q1_fleet_entries}
    UNION ALL
    SELECT 'crowding_out', [avg_surcharge, avg_tip_ratio] FROM ${tip_crowding_out}
    UNION ALL
    SELECT 'rain_tax', [rainy, trip_count] FROM ${rain_demand}
    UNION ALL
    SELECT 'top_leakage_pickups', [leakage_count] FROM ${top_leakage_pickups}
    UNION ALL
    SELECT 'compliance_stats', [total_entering, compliant_trips] FROM ${compliance_stats}
    UNION ALL
    SELECT 'monthly_kpis', [total_trips, total_revenue, congestion_revenue, avg_distance, avg_duration_minutes]
    FROM ${monthly_kpis}
    UNION ALL
    SELECT 'dashboard_zone_counts', [trip_count, revenue] FROM ${dashboard_zone_counts}
    UNION ALL
    SELECT 'dashboard_leakage', [leakage_trips, leakage_revenue] FROM ${dashboard_leakage}
    UNION ALL
    SELECT 'border_effect', [trips_2024, trips_2025, percent_change] FROM ${border_effect}
    UNION ALL
    SELECT 'velocity_heatmap', [weekday, hour, avg_speed] FROM ${velocity_heatmap}
)
SELECT dataset, count(numbers) AS row_count, coalesce(sum(list_sum(numbers)), 0) AS control_total
FROM unnest([
    'imputed_december_2025', 'unified_trips', 'audit_log', 'clean_trips', 'congestion_zone', 'leakage_trips',
    'q1_yellow_green', 'crowding_out', 'rain_tax', 'top_leakage_pickups', 'compliance_stats', 'monthly_kpis',
    'dashboard_zone_counts', 'dashboard_leakage', 'border_effect', 'velocity_heatmap'
]) names(dataset)
LEFT JOIN published USING (dataset)
GROUP BY dataset
