"""Calendar periods. Quarters and months are indexed so that adjacent periods differ by one."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    day,
    floor,
    hour,
    lit,
    make_date,
    make_timestamp_ntz,
    month,
    pmod,
    quarter,
    year,
)


def quarter_index(date_col: Column | str = "order_date") -> Column:
    """Return the number of whole quarters from year 0 to ``date_col``."""
    return (year(date_col) * 4 + quarter(date_col) - 1).alias("quarter_index")


def quarter_year() -> Column:
    """Derive ``year`` from the ``quarter_index`` column."""
    return floor(col("quarter_index") / 4).alias("year")


def quarter_label() -> Column:
    """Derive the ``quarter`` label, ``Q1`` to ``Q4``, from the ``quarter_index`` column."""
    quarter_number = pmod(col("quarter_index"), lit(4)) + 1
    return concat(lit("Q"), quarter_number.cast("string")).alias("quarter")


def month_index(date_col: Column | str = "order_date") -> Column:
    """Return the number of whole months from year 0 to ``date_col``."""
    return (year(date_col) * 12 + month(date_col) - 1).alias("month_index")


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return make_date(floor(index / 12), pmod(index, lit(12)) + 1, lit(1))


def month_name(month_number: Column | str) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return date_format(make_date(lit(2000), month_number, lit(15)), "MMMM")


def hour_start(clock_time: Column | str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour. ``date_trunc`` would use the session time zone."""
    fields = (extract(clock_time) for extract in (year, month, day, hour))
    return make_timestamp_ntz(*fields, lit(0), lit(0))
