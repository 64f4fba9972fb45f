"""Strict parsers for the numbers and dates in an export. Each returns null for malformed input.

Spark's casts alone would trim spaces, accept exponents and round off a fifth decimal place, so the
whole string must match a regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

from martwright.schema import DATE, LONG, PRICE

PRICE_PATTERN = "-?[0-9]{1,14}([.][0-9]{1,4})?"
QUANTITY_PATTERN = "-?[0-9]{1,9}"
DATE_PATTERN = "(?!0000)[0-9]{8}"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_price(text: Column) -> Column:
    """Parse an exact price with up to four decimal places."""
    return when(_full_match(text, PRICE_PATTERN), text.try_cast(PRICE))


def parse_quantity(text: Column) -> Column:
    """Parse an integer quantity, which is negative for returned goods."""
    return when(_full_match(text, QUANTITY_PATTERN), text.try_cast(LONG))


def parse_date(text: Column) -> Column:
    """Parse a valid Gregorian date in ``yyyyMMdd`` format, from year 1 onward."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(_full_match(text, DATE_PATTERN), iso_date.try_cast(DATE))
