"""Column expressions for normalizing whitespace and customer names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    split,
    trim,
)

# The code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_name(name: Column | str = "name") -> Column:
    """Trim ``name`` and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(name, f"[{WHITE_SPACE}]+", " "))


def name_parts(name: Column | str = "name") -> dict[str, Column]:
    """Split ``name`` into ``first_name`` (first word) and ``last_name`` (the rest, or ``''``)."""
    parts = split(clean_name(name), " ", 2)
    return {"first_name": parts[0], "last_name": coalesce(get(parts, 1), lit(""))}


def display_name() -> Column:
    """Format a stored customer's name for reports. A one-word name has a trailing space."""
    return concat("first_name", lit(" "), "last_name")


def full_name() -> Column:
    """Return a stored customer's trimmed name, for use as a lookup key."""
    return strip(display_name())
