SELECT taxi_type, vendor_id, count(unitemised_cents) AS checked,
    count(*) FILTER (unitemised_cents > 0) AS overbilled, count(*) FILTER (unitemised_cents < 0) AS underbilled,
    sum(greatest(unitemised_cents, 0)) / 100 AS overbilled_amount,
    sum(greatest(-unitemised_cents, 0)) / 100 AS underbilled_amount,
    (overbilled + underbilled) / nullif(checked, 0) AS mismatch_rate
FROM trips GROUP BY taxi_type, vendor_id
