"""Measure functional dependencies between the flat export's fields to check its normalization."""

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    inline,
    length,
    lit,
    md5,
    stack,
    unhex,
    when,
)

from martwright.functions.parsing import parse_price
from martwright.operators.frames import (
    literal_array,
    literal_table,
    with_columns_evaluated_once,
)
from martwright.operators.lists import explode_lists
from martwright.schema import CUSTOMER_FIELDS, EXPORT_FIELDS, LIST_FIELDS
from martwright.sources.export import Export

_FIELD_PAIR_COLUMNS = ["determinant_no", "dependent_no"]
_FIELD_PAIR_SCHEMA = "determinant_no long, dependent_no long"


def measure_field_dependencies(export: Export) -> DataFrame:
    """Measure the functional dependency for each ordered pair of fields, numbered from 1.

    Records are exploded to one row per position present in all six lists. ``conflicting_values``
    counts determinant values that map to multiple dependent values, ``violating_rows`` is the
    minimum number of rows to remove for the dependency to hold, and ``strength`` is the fraction of
    rows remaining. Both directions of a pair share one count of its value combinations, which is
    partially aggregated before the shuffle.
    """
    field_numbers = range(1, len(EXPORT_FIELDS) + 1)
    price = col("product_unit_price")
    exploded_df = explode_lists(
        export.records(), LIST_FIELDS, CUSTOMER_FIELDS
    ).withColumn(
        "product_unit_price", coalesce(parse_price(price).cast("string"), price)
    )
    unordered_pairs = (
        dict(zip(_FIELD_PAIR_COLUMNS, pair)) for pair in combinations(field_numbers, 2)
    )
    left_value, right_value = (
        element_at("values", col(index_col).cast("int"))
        for index_col in _FIELD_PAIR_COLUMNS
    )
    pair_counts_df = (
        with_columns_evaluated_once(
            exploded_df, values=array(*map(_compact_value, EXPORT_FIELDS))
        )
        .select("values", inline(literal_array(unordered_pairs, _FIELD_PAIR_SCHEMA)))
        .groupBy(
            *_FIELD_PAIR_COLUMNS, left_value.alias("one"), right_value.alias("other")
        )
        .count()
    )
    both_directions = stack(
        lit(2), *_FIELD_PAIR_COLUMNS, "one", *reversed(_FIELD_PAIR_COLUMNS), "other"
    ).alias(*_FIELD_PAIR_COLUMNS, "value")
    metrics_df = (
        pair_counts_df.select("count", both_directions)
        .groupBy(*_FIELD_PAIR_COLUMNS, "value")
        .agg(
            F.sum("count").alias("rows"),
            (F.sum("count") - F.max("count")).alias("surplus"),
        )
        .groupBy(*_FIELD_PAIR_COLUMNS)
        .agg(
            count("*").alias("determinant_values"),
            count_if(col("surplus") > 0).alias("conflicting_values"),
            F.sum("surplus").alias("violating_rows"),
            (1 - F.sum("surplus") / F.sum("rows")).alias("strength"),
        )
    )
    ordered_pairs = (
        dict(zip(_FIELD_PAIR_COLUMNS, pair)) for pair in permutations(field_numbers, 2)
    )
    return (
        literal_table(exploded_df.sparkSession, ordered_pairs, _FIELD_PAIR_SCHEMA)
        .join(broadcast(metrics_df), _FIELD_PAIR_COLUMNS, "left")
        .fillna(1.0, ["strength"])
        .fillna(0)
    )


def _compact_value(field: str) -> Column:
    """Return the field's raw bytes, or its MD5 digest if it is 16 bytes or longer.

    The digest is 16 bytes, so it cannot collide with an unhashed value.
    """
    value = col(field).cast("binary")
    return when(length(value) < 16, value).otherwise(unhex(md5(value)))
