"""Approximate aggregations based on mergeable, bounded-size sketches."""
