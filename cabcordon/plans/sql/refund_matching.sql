WITH numbered AS (
    SELECT taxi_type, month, fare,
        {'times': [pickup_time, dropoff_time], 'ends': [pickup_loc, dropoff_loc], 'miles': trip_distance} AS journey,
        row_number() OVER (PARTITION BY taxi_type, journey, fare) AS nth
    FROM trips WHERE pickup_time IS NOT NULL
)
SELECT refund.taxi_type, refund.month, count(*) AS refunds, count(charge.nth) AS matched,
    count(*) - count(charge.nth) AS unmatched, coalesce(sum(charge.fare), 0) AS reversed_fare
FROM numbered refund
LEFT JOIN numbered charge ON refund.taxi_type = charge.taxi_type AND refund.journey IS NOT DISTINCT FROM charge.journey
    AND refund.fare = -charge.fare AND refund.nth = charge.nth
WHERE refund.fare < 0
GROUP BY ALL
