"""Cross join the members of linked groups, for the few outputs that require every pair.

Joining on the group would generate all pairs of a large group in one task. Instead, groups are
split into small blocks, and block pairs are distributed evenly across tasks and exploded there.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from martwright.operators.frames import get_shuffle_partitions
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import materialize

MEMBERS_PER_BLOCK = 32


def expand_group_pairs(
    links_df: DataFrame,
    members_df: DataFrame,
    other_members_df: DataFrame | None = None,
) -> DataFrame:
    """Expand each link to the cross product of the members of its ``group`` and ``other_group``.

    Members come from ``members_df``, keyed by ``group``. The other side uses ``other_members_df``
    if given. The remaining member columns are returned as the structs ``one`` and ``other``.
    """
    blocks_df = _split_into_blocks(members_df)
    other_blocks_df = (
        blocks_df if other_members_df is None else _split_into_blocks(other_members_df)
    )
    pairs_df = links_df
    for prefix, side_df in (("", blocks_df), ("other_", other_blocks_df)):
        side_df = side_df.toDF(*(prefix + name for name in side_df.columns))
        group_col, block_col, num_blocks_col = (
            prefix + name for name in ("group", "block", "blocks")
        )
        pairs_df = (
            pairs_df.join(
                side_df.select(group_col, num_blocks_col).distinct(), group_col
            ).withColumn(block_col, explode(sequence(lit(0), col(num_blocks_col) - 1)))
            # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
            .join(side_df.drop(num_blocks_col).hint("merge"), [group_col, block_col])
        )
    return (
        pairs_df.repartition(
            get_shuffle_partitions(links_df),
            "group",
            "block",
            "other_group",
            "other_block",
        )
        .withColumn("one", explode("members"))
        .select(*links_df.columns, "one", explode("other_members").alias("other"))
    )


def _split_into_blocks(members_df: DataFrame) -> DataFrame:
    member = struct(*members_df.drop("group").columns)
    num_blocks = ceil(count("*") / MEMBERS_PER_BLOCK).alias("blocks")
    large_groups_df = (
        members_df.groupBy("group").agg(num_blocks).where(col("blocks") > 1)
    )
    return materialize(
        join_lookup(members_df, large_groups_df, "group", "left")
        .fillna(1, ["blocks"])
        .groupBy("group", "blocks", pmod(xxhash64(member), "blocks").alias("block"))
        .agg(collect_list(member).alias("members"))
    )
