"""Jobs that modify a stored mart: incremental loads, feeds, corrections and rebuilds."""
