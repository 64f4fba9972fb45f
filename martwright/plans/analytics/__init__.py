"""Additional analytics on the mart: by geography and period, by customer, and by basket."""
