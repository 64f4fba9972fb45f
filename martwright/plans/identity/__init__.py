"""Identity resolution: find customer rows that refer to the same person."""
