"""Column expressions for text, numbers, money and dates in sales data."""
