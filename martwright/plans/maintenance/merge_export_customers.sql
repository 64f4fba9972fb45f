SELECT customer_id, first_name, last_name, address, city, country_id, change FROM merged_customers
