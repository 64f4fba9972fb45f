SELECT name, customer_id FROM customer_ids
