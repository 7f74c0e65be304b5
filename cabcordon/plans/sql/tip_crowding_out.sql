SELECT month, avg(congestion_surcharge) AS avg_surcharge, avg(tip_amount / fare) AS avg_tip_ratio
FROM clean WHERE fare > 0 AND tip_amount IS NOT NULL GROUP BY ALL
