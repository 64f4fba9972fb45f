SELECT region_id, region FROM loaded_region
