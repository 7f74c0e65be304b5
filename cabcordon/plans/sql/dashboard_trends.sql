SELECT month, total_trips, total_revenue, congestion_revenue, avg_surcharge, avg_tip_ratio, leakage_revenue
FROM ${monthly_kpis} LEFT JOIN ${tip_crowding_out} USING (month) LEFT JOIN ${dashboard_leakage} USING (month)
ORDER BY month
