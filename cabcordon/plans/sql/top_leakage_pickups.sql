SELECT pickup_loc, count(*) AS leakage_count
FROM leaks GROUP BY pickup_loc
QUALIFY row_number() OVER (ORDER BY count(*) DESC, pickup_loc NULLS LAST) <= 3
