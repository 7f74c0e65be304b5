FROM zone_ids
