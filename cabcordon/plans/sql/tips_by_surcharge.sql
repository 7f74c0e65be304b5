SELECT year, payment_type, if(congestion_surcharge IS NULL, 'unknown', if(paid, 'paid', 'none')) AS surcharge,
    count(*) AS trips, avg((tip_amount > 0)::INT) AS tipped_share, avg(tip_ratio) AS avg_tip_ratio,
    median(tip_ratio) AS median_tip_ratio
FROM clean WHERE tip_ratio IS NOT NULL GROUP BY ALL
