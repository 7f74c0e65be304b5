SELECT month, count(*) AS leakage_trips, sum(total_amount) AS leakage_revenue FROM leaks GROUP BY ALL
