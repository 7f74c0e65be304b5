SELECT response_id, position, site, trip_date, precipitation FROM readings
