"""Split and explode parallel lists stored as delimited strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    split,
)

from martwright.schema import ITEM_SEPARATOR


def items(packed: Column | str) -> Column:
    """Split a delimited string, keeping empty items. An empty string yields one empty item."""
    return split(packed, ITEM_SEPARATOR)


def item_count(packed: Column | str) -> Column:
    """Count the :func:`items` in a delimited string without splitting it."""
    return octet_length(packed) - octet_length(replace(packed, lit(ITEM_SEPARATOR))) + 1


def explode_lists(
    df: DataFrame,
    list_cols: Sequence[str],
    keep: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Explode to one row per 1-based ``position``, up to the shortest list in ``list_cols``.

    Each list column then holds its item at that position. ``optional`` lists do not truncate the
    result and are padded with nulls. The ``keep`` columns are repeated on every row.
    """
    all_list_cols = [*list_cols, *optional]
    arrays_df = df.select(*keep, *(items(name).alias(name) for name in all_list_cols))
    min_length = array_min(array(*(size(name) for name in list_cols)))
    zipped = F.slice(arrays_zip(*all_list_cols), 1, min_length)
    return arrays_df.select(*keep, posexplode(zipped).alias("_index", "_items")).select(
        *keep, (col("_index") + 1).cast("long").alias("position"), "_items.*"
    )
