"""Assign shingle sets to candidate blocks, so that no similar pair is missed and few sets shuffle.

Blocking uses prefix filtering. Shingles have one global order: known common shingles come last, and
the rest are ordered by hash. With threshold ``t``, a set's *probe* is the prefix covering
``1.25 - t`` of it, which is half at ``t = 0.75``. The probes of two similar sets then overlap in at
least a quarter of either set, or ``t`` of it if that is less.

The frequency (``holders``) of every probe shingle is counted. A set can skip just under that
quarter, and skips its most frequent shingles. Most sets are then left with only shingles unique to
them, and are pruned. Each remaining shingle assigns the set to a *block*, identified by the lowest
key among the sets with that shingle. Two similar sets both keep their rarest shared shingle, so
they share a block. Near-duplicates have the same lowest keys, so each is assigned to a few blocks
rather than one per shingle.

Shingles and sets are represented by short hashes here. A collision can only add candidate pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    log2,
    sequence,
    xxhash64,
)

from martwright.llm.batches import (
    offsets,
    to_binary_array,
    find_run_starts,
    slice_text_batches,
)
from martwright.llm.shingles import (
    unique_digest_indices,
    compute_set_digests,
    compute_shingle_sets,
)
from martwright.operators.frames import get_shuffle_partitions
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import materialize

DIGEST_COLUMNS = ["set_key", "set_check"]
SLICE_BYTES = 4 << 20
# Probes extend this fraction of a set past the prefix in which similar sets must first overlap.
PROBE_MARGIN = Fraction(1, 4)
# A shingle is common if it occurs in at least this many distinct sets of one slice. The most common
# are sent to every task, at 16 bytes each, and their occurrences are never shuffled to a single
# partition. The rest are handled as ordinary shingles.
MIN_COMMON_COUNT_PER_SLICE = 3
MAX_COMMON_SHINGLES = 500_000
SHINGLES_PER_BUCKET = 1_000_000
_COUNT_UPPER_BOUND = 1 << 50


def profile_shingle_sets(docs: DataFrame, width: int) -> tuple[DataFrame, pd.Series]:
    """Return each row's ``doc_id``, set digest and ``n_shingles``, and each common shingle's block.

    Both are computed in one pass over the texts. Common shingles are sorted by ascending frequency.
    """
    schema = "doc_id long, set_key long, set_check long, n long, shingle long"
    profile = materialize(docs.mapInArrow(partial(_profile_batches, width), schema))
    common = (
        profile.where(col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("n").alias("holders"), F.min("set_key").alias("block"))
    )
    top_shingles = (
        _top_common_shingles(common)
        .toArrow()
        .sort_by([(key, "ascending") for key in common.columns])
    )
    top_shingles = top_shingles.sort_by("holders")
    doc_stats = profile.where(col("shingle").isNull())
    return (
        doc_stats.select("doc_id", *DIGEST_COLUMNS, col("n").alias("n_shingles")),
        pd.Series(top_shingles["block"].to_numpy(), top_shingles["shingle"].to_numpy()),
    )


def assign_candidate_blocks(
    docs: DataFrame, sets: DataFrame, common: pd.Series, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row of ``sets`` once per assigned ``block``. Similar sets share a block."""
    probe_fraction = min(1 - threshold + PROBE_MARGIN, 1)
    overlap_fraction = threshold + probe_fraction - 1
    n_probe_shingles = (sets.agg(F.sum("n_shingles")).first()[0] or 0) * probe_fraction
    buckets = max(
        ceil(n_probe_shingles / SHINGLES_PER_BUCKET), 4 * get_shuffle_partitions(docs)
    )
    partition_probes = partial(
        _partition_probes, common, width, probe_fraction, buckets
    )
    common_blocks = common.to_numpy()
    frequency_window = Window.partitionBy("set_key").orderBy(
        desc("holders"), desc("block")
    )
    assignments = materialize(
        docs.select("text")
        .mapInArrow(partition_probes, "bucket long, codes binary, set_keys binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_shared_probes(common_blocks, bucket),
            "set_key long, holders long, block long",
        )
        .groupBy("set_key", "holders", "block")
        .count()
        .join(sets.select("set_key", "n_shingles"), "set_key")
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .where(col("so_far") >= _ceil_fraction_of_shingles(overlap_fraction))
        .select("set_key", "block")
        .distinct()
    )
    # A block id is a set key. Remapping it to that set's lowest block merges near-duplicate groups.
    parent_blocks = (
        assignments.groupBy("set_key").agg(F.min("block")).toDF("block", "onward")
    )
    merged = join_lookup(assignments, parent_blocks, "block", "left").select(
        "set_key", least("block", "onward").alias("block")
    )
    # Compare a pair in its smaller set's size bucket, so long and short texts never share a block.
    size_buckets = sequence(
        _size_bucket(_ceil_fraction_of_shingles(threshold)),
        _size_bucket(col("n_shingles")),
    )
    return (
        sets.withColumn("size_class", explode(size_buckets))
        .join(merged, "set_key")
        .select(*sets.columns, xxhash64("block", "size_class").alias("block"))
        .distinct()
    )


def _ceil_fraction_of_shingles(share: Fraction) -> Column:
    """Return ``ceil(share * n_shingles)``, computed with integer arithmetic."""
    numerator, denominator = share.as_integer_ratio()
    return expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


def _size_bucket(size: Column) -> Column:
    return floor(F.length(F.bin(size)) / 3)


def _top_common_shingles(common: DataFrame) -> DataFrame:
    """Return at most ``MAX_COMMON_SHINGLES`` of the most frequent shingles.

    The cutoff comes from a histogram, which avoids a single-task limit.
    """
    frequency_bin = floor(log2("holders") * 8)
    running_total = 0
    for bin_id, count in sorted(
        common.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        running_total += count
        if running_total > MAX_COMMON_SHINGLES:
            return common.where(frequency_bin > bin_id)
    return common


def _profile_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def make_batch(**columns: np.ndarray) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["n"]), pa.int64())
        names = ["doc_id", *DIGEST_COLUMNS, "n", "shingle"]
        return pa.record_batch({name: columns.get(name, nulls) for name in names})

    for docs in slice_text_batches(batches, SLICE_BYTES):
        sets = compute_shingle_sets(docs["text"], width)
        digests = compute_set_digests(sets)
        sizes = np.array([len(shingles) for shingles in sets])
        yield make_batch(
            doc_id=docs["doc_id"], n=sizes, **dict(zip(DIGEST_COLUMNS, digests.T))
        )

        unique_rows = unique_digest_indices(digests)
        shingles = np.concatenate([sets[row] for row in unique_rows])
        sorted_shingles = np.sort(shingles)
        starts = find_run_starts(sorted_shingles)
        frequencies = np.diff(starts, append=len(sorted_shingles))
        is_common = frequencies >= MIN_COMMON_COUNT_PER_SLICE
        common = sorted_shingles[starts[is_common]]
        # The sets are sorted by key, so a shingle first occurs in the set with the lowest key.
        common_indices = pd.Index(common).get_indexer(shingles)
        positions = np.flatnonzero(common_indices >= 0)
        first_positions = positions[
            np.unique(common_indices[positions], return_index=True)[1]
        ]
        min_key_rows = unique_rows[
            offsets(sizes[unique_rows]).searchsorted(first_positions, "right") - 1
        ]
        yield make_batch(
            shingle=common, n=frequencies[is_common], set_key=digests[min_key_rows, 0]
        )


def _partition_probes(
    common: pd.Series,
    width: int,
    share: Fraction,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the probe shingles of each slice, packed into one row per bucket.

    Ordinary shingles are bucketed by hash. Common shingles, which have negative codes, are bucketed
    by set key to avoid skew: their sets need not be co-located and could be a third of all sets.
    """
    for docs in slice_text_batches(batches, SLICE_BYTES):
        sets = compute_shingle_sets(docs["text"], width)
        digests = compute_set_digests(sets)
        unique_rows = unique_digest_indices(digests)
        shingles = np.concatenate([sets[row] for row in unique_rows])
        bounds = offsets([len(sets[row]) for row in unique_rows])
        probe_lengths = -(-np.diff(bounds) * share.numerator // share.denominator)
        rank = common.index.get_indexer(shingles)
        probe_indices = np.concatenate(
            [
                start + np.argsort(rank[start:end], kind="stable")[:length]
                for start, end, length in zip(bounds, bounds[1:], probe_lengths)
            ]
        )
        shingles, rank, keys = (
            shingles[probe_indices],
            rank[probe_indices],
            digests[unique_rows, 0].repeat(probe_lengths),
        )
        codes = np.where(rank < 0, shingles & 0x7FFFFFFF, ~rank).astype(np.int32)
        bucket_ids = np.where(rank < 0, shingles >> 31, keys) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        bucket_bounds = np.append(find_run_starts(bucket_ids[order]), len(order))
        yield pa.record_batch(
            [
                bucket_ids[order[bucket_bounds[:-1]]],
                to_binary_array(codes[order], bucket_bounds),
                to_binary_array(keys[order], bucket_bounds),
            ],
            ["bucket", "codes", "set_keys"],
        )


def _find_shared_probes(common_blocks: np.ndarray, bucket: pa.Table) -> pa.Table:
    """Return one row per set and probe shingle shared with other sets, with the shingle's block."""
    codes = np.frombuffer(b"".join(bucket["codes"].to_numpy()), np.int32)
    order = np.argsort(codes)
    keys = np.frombuffer(b"".join(bucket["set_keys"].to_numpy()), np.int64)[order]
    starts = find_run_starts(codes[order])
    rank = ~codes[order[starts]].astype(np.int64)
    counts = np.diff(starts, append=len(codes))
    is_common = rank >= 0
    block_ids = np.minimum.reduceat(keys, starts)
    is_shared = is_common | (block_ids != np.maximum.reduceat(keys, starts))
    block_ids[is_common] = common_blocks[rank[is_common]]
    frequencies = np.where(is_common, _COUNT_UPPER_BOUND + rank, counts)
    return pa.table(
        {
            "set_key": keys[is_shared.repeat(counts)],
            "holders": frequencies.repeat(counts * is_shared),
            "block": block_ids.repeat(counts * is_shared),
        }
    )
