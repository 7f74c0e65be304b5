SELECT locationid, borough, zone_name,
    if(locationid IN (FROM zone_ids), 'zone', if(borough = 'Manhattan', 'border', 'other')) AS area
FROM zone_lookup
