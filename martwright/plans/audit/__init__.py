"""Data quality checks on an export before it is loaded, and on the stored mart."""
