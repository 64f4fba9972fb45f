"""Split the blocks of the Jaccard join into bounded units of work to handle skew.

An oversized block is split into *tiles*, and each pair of tiles is compared in its own task. Most
of those comparisons can be skipped. Jaccard distance satisfies the triangle inequality, so all sets
within half the maximum distance of one *pivot* match each other. Pairs within such a *clique* are
never compared, so a very large group of near-duplicates is processed in linear time.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from martwright.llm.batches import make_text_udf
from martwright.llm.set_blocks import DIGEST_COLUMNS
from martwright.operators.frames import get_shuffle_partitions
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import materialize

# Target number of shingles per tile. A tile holds between 8 and 1,024 sets.
TILE_SHINGLES = 1 << 18
_TILE_PAIR_KEY = ["block", "low_tile", "high_tile"]


def drop_singleton_blocks(assignments: DataFrame) -> DataFrame:
    """Drop blocks that contain only one set, and return one row per remaining set.

    ``blocks`` lists the set's remaining blocks, and ``crowd`` is its largest oversized one, if any.
    """
    block_stats = (
        assignments.groupBy("block")
        .agg(count("*").alias("sets"), F.sum(_estimate_set_cost()).alias("load"))
        .where(col("sets") > 1)
    )
    oversized_block = when(col("load") > TILE_SHINGLES, struct("load", "block"))
    return materialize(
        join_lookup(assignments, block_stats, "block")
        .groupBy("doc_id", *DIGEST_COLUMNS, "n_shingles", "copies")
        .agg(
            collect_list("block").alias("blocks"),
            F.max(oversized_block).block.alias("crowd"),
        )
    )


def with_cliques(skewed_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``clique``: the set's ``crowd`` block if it is near that block's pivot, otherwise null.

    The pivot is the set with the most exact duplicates among those with the same ``crowd``.
    """
    pivot = max_by("shingles", struct("copies", *DIGEST_COLUMNS)).alias("pivot")
    is_near_pivot = make_text_udf(
        partial(_is_similar_to_pivot, (1 + threshold) / 2), "boolean"
    )
    return materialize(
        join_lookup(skewed_sets, skewed_sets.groupBy("crowd").agg(pivot), "crowd")
        .withColumn("clique", when(is_near_pivot("shingles", "pivot"), col("crowd")))
        .drop("pivot")
    )


def group_by_tile_pair(regular_sets: DataFrame, skewed_sets: DataFrame) -> GroupedData:
    """Assign each set a ``tile`` and group the sets by block and tile pair.

    ``regular_sets`` are not in any oversized block. The largest clique of an oversized block takes
    its last (*settled*) tiles, which are paired only with the preceding (*open*) tiles.
    """
    assignments = skewed_sets.withColumn("block", explode("blocks"))
    largest_clique = F.max(when(col("clique").isNotNull(), struct("load", "clique")))
    clique_load = zeroifnull(largest_clique.load)
    tile_layouts = (
        assignments.groupBy("block", "clique")
        .agg(F.sum(_estimate_set_cost()).alias("load"))
        .groupBy("block")
        .agg(
            largest_clique.clique.alias("settled"),
            ceil(clique_load / TILE_SHINGLES).alias("settled_tiles"),
            ceil((F.sum("load") - clique_load) / TILE_SHINGLES).alias("open_tiles"),
            (F.sum("load") > TILE_SHINGLES).alias("is_crowded"),
        )
        .where("is_crowded")
    )
    in_largest_clique = col("clique") == col("settled")
    open_tiles = col("open_tiles")
    clique_tile = when(
        in_largest_clique, open_tiles + pmod("set_check", "settled_tiles")
    )
    n_pairs = when(in_largest_clique, open_tiles).otherwise(
        open_tiles + col("settled_tiles")
    )
    return (
        join_lookup(assignments, tile_layouts, "block", "left")
        .unionByName(
            regular_sets.withColumn("block", explode("blocks")),
            allowMissingColumns=True,
        )
        .fillna({"open_tiles": 1, "settled_tiles": 0})
        .where(n_pairs > 0)
        .withColumn("tile", clique_tile.otherwise(pmod("set_check", open_tiles)))
        .withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
        .withColumn("low_tile", least("tile", "other"))
        .withColumn("high_tile", greatest("tile", "other"))
        .select(*_TILE_PAIR_KEY, "tile", *skewed_sets.drop("crowd").columns)
        # Tiles are compute-heavy for their size, so small partitions must not be coalesced.
        .repartition(get_shuffle_partitions(skewed_sets), *_TILE_PAIR_KEY)
        .groupBy(*_TILE_PAIR_KEY)
    )


def _estimate_set_cost() -> Column:
    min_cost = lit(TILE_SHINGLES // 1024)
    max_cost = lit(TILE_SHINGLES // 8)
    return least(greatest("n_shingles", min_cost), max_cost)


def _is_similar_to_pivot(
    similarity: Fraction, sets: pa.Array, pivots: pa.Array
) -> pa.Array:
    def meets_threshold(*pair: bytes) -> bool:
        shingles, pivot = (np.frombuffer(buffer, np.int64) for buffer in pair)
        overlap = len(np.intersect1d(shingles, pivot, assume_unique=True))
        return overlap >= similarity * (len(shingles) + len(pivot) - overlap)

    return pa.array(
        map(meets_threshold, sets.to_pylist(), pivots.to_pylist()), pa.bool_()
    )
