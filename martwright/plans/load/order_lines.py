"""Assign sequential ids to an export's valid purchases in source order, without sorting them.

Lines within a block are read in order, and exploding them preserves that order. Purchases are
validated without a shuffle, so each valid one can take a monotonically increasing serial number,
which is converted to its id using the row counts of the preceding blocks. Foreign keys to
dimensions too large to broadcast are looked up afterwards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from martwright.mart import Mart
from martwright.operators.joins import fits_broadcast
from martwright.operators.lookups import NAME_COLUMN, build_name_lookup, with_ids
from martwright.operators.ordering import with_dense_ids
from martwright.plans.load.screening import (
    ValidationResult,
    validate_items,
    validate_purchases,
)
from martwright.schema import ORDER_DETAIL, Table
from martwright.sources.export import (
    BLOCK,
    LINE_KEY,
    PURCHASE_FIELDS,
    SOURCE_ORDER,
    Export,
    explode_items,
)
from martwright.sources.scratch import materialize


def assign_order_ids(
    export: Export, parents: Mart
) -> tuple[DataFrame, ValidationResult]:
    """Return the order lines with their ids, and the validation result with rejected purchases."""
    large_dims = [
        table for table in ORDER_DETAIL.parents if not fits_broadcast(parents[table])
    ]
    unresolved = {
        table: materialize(_find_unresolved_names(export, table, parents[table]))
        for table in large_dims
    }
    if not all(map(fits_broadcast, unresolved.values())):
        # Too many unresolved names to broadcast: validation shuffles, so source order must be restored.
        validation = validate_purchases(export, parents.product, parents.customer)
        validation = validation.materialized(*ORDER_DETAIL.values)
        return (
            with_dense_ids(validation.accepted, ORDER_DETAIL.key, SOURCE_ORDER),
            validation,
        )

    purchases = explode_items(export.in_blocks().records(BLOCK), PURCHASE_FIELDS)
    for table in ORDER_DETAIL.parents:
        lookup = (
            unresolved[table]
            if table in large_dims
            else build_name_lookup(table, parents[table])
        )
        purchases = purchases.join(broadcast(lookup), NAME_COLUMN[table], "left")
        if table in large_dims:
            purchases = purchases.withColumn(
                table.key, when(col(table.key).isNull(), 0)
            )
    parent_cols = (
        NAME_COLUMN[table] if table in large_dims else table.key
        for table in ORDER_DETAIL.parents
    )
    validation = validate_items(
        purchases, "bad_quantity", "bad_date", "unknown_product", "unknown_customer"
    )
    serial = validation.if_accepted(monotonically_increasing_id()).alias("serial")
    validation = validation.materialized(
        *parent_cols, "order_date", "quantity_ordered", BLOCK, serial
    )

    order_lines = validation.accepted.join(
        broadcast(_compute_block_offsets(validation.accepted)), BLOCK
    )
    order_lines = order_lines.withColumn(
        ORDER_DETAIL.key, col("serial") + col("offset")
    )
    for table in large_dims:
        order_lines = with_ids(
            order_lines, table, parents[table], probe=validation.items
        )
    return order_lines, validation


def _find_unresolved_names(
    export: Export, table: Table, dimension: DataFrame
) -> DataFrame:
    """Return the purchases' names missing from ``dimension``, with a flag in the id column."""
    name_col = NAME_COLUMN[table]
    source_df = export.purchases() if name_col in PURCHASE_FIELDS else export.records()
    flagged_names = source_df.select(name_col, lit(True).alias(table.key)).distinct()
    return flagged_names.join(
        build_name_lookup(table, dimension), name_col, "left_anti"
    )


def _compute_block_offsets(valid_df: DataFrame) -> DataFrame:
    """Compute the offset that converts each block's serial numbers to order ids.

    Collects one row per block to the driver. Blocks are either text file splits (not tracked for
    exports with more than ``MAX_BROADCAST_BLOCKS`` of them) or shuffle partitions.
    """
    blocks = (
        valid_df.groupBy(BLOCK, "file_name")
        .agg(
            *(F.min(name).alias(name) for name in ("line_no", "serial")),
            count("*").alias("n")
        )
        .groupBy(BLOCK)
        .agg(F.min(struct(*LINE_KEY, "serial")).alias("first"), F.sum("n").alias("n"))
        .select(BLOCK, "first.*", "n")
        .toArrow()
        .sort_by([(name, "ascending") for name in LINE_KEY])
    )
    counts = blocks["n"].to_numpy()
    offsets = np.cumsum(counts) - counts + 1 - blocks["serial"].to_numpy()
    table = pa.table({BLOCK: blocks[BLOCK], "offset": offsets})
    return valid_df.sparkSession.createDataFrame(table)
