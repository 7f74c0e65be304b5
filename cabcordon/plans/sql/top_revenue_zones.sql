FROM ${dashboard_zone_counts} ORDER BY round(revenue * 100) DESC NULLS LAST, pickup_loc NULLS LAST LIMIT 10
