SELECT taxi_type, pickup_time, month, congestion_surcharge, tip_ratio FROM clean
