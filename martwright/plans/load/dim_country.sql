SELECT country_id, country, region_id FROM loaded_country
