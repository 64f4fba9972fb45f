"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

Two documents are *linked* when the Jaccard similarity of their shingle sets meets the threshold; an
empty set has no links. The only approximation is that shingles are compared by 64-bit hashes.

Identical sets are deduplicated, with the lowest ``doc_id`` as representative. ``set_blocks``
assigns the distinct sets to candidate blocks, and only candidates are loaded. ``set_tiles``
partitions large blocks across the cluster, and ``set_trie`` runs the join within each task.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
)

from martwright.llm.batches import offsets, to_binary_array, slice_text_batches
from martwright.llm.set_blocks import (
    DIGEST_COLUMNS,
    profile_shingle_sets,
    assign_candidate_blocks,
)
from martwright.llm.set_tiles import (
    group_by_tile_pair,
    with_cliques,
    drop_singleton_blocks,
)
from martwright.llm.set_trie import join_sets
from martwright.llm.shingles import (
    SHINGLE_WORDS,
    unique_digest_indices,
    compute_set_digests,
    compute_shingle_sets,
)
from martwright.operators.components import connected_components
from martwright.operators.frames import temp_column_name
from martwright.operators.joins import join_by_shuffle, join_lookup
from martwright.sources.scratch import keeps_only_result, materialize

DEFAULT_JACCARD_THRESHOLD = 0.75


class _ShingledCorpus(NamedTuple):
    """Per-row sets, distinct sets, and join candidates without and with a ``crowd`` assignment."""

    documents: DataFrame
    sets: DataFrame
    others: DataFrame
    crowds: DataFrame


@keeps_only_result
def similarity_classes(
    docs: DataFrame,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per document with its near-duplicate cluster.

    The columns are ``doc_id``; ``n_shingles``; ``component_id``, the lowest id in its connected
    component; ``n_links``, the number of other documents linked to it; and ``representative_id``,
    the lowest id with an identical set. Pairs are aggregated within each task and never shuffled.

    A null or blank text forms its own cluster. Rows with a null id are dropped, and duplicate rows
    count once. An id with several distinct texts gets a row for each and merges their clusters.
    """
    min_similarity = _as_fraction(threshold)
    corpus = _build_shingled_corpus(docs, min_similarity, width)
    crowds = with_cliques(corpus.crowds, min_similarity)
    tile_summaries = group_by_tile_pair(corpus.others, crowds).applyInArrow(
        lambda key, rows: _summarize_links(min_similarity, key, rows),
        "doc_id long, set_key long, set_check long, root long, links long",
    )
    link_summaries = materialize(tile_summaries.unionByName(_summarize_cliques(crowds)))
    link_counts = link_summaries.groupBy(*DIGEST_COLUMNS).agg(
        F.sum("links").alias("links")
    )
    sets = corpus.sets.join(link_counts, DIGEST_COLUMNS, "left").select(
        *DIGEST_COLUMNS,
        col("doc_id").alias("representative_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    members = materialize(
        join_lookup(
            corpus.documents, sets.where(col("n_links") > 0), DIGEST_COLUMNS, "left"
        ).distinct()
    )
    # Exact duplicates inherit their representative's component. Only ids with several sets add edges.
    bridge_edges = (
        members.groupBy("doc_id")
        .agg(count("*").alias("sets"))
        .where(col("sets") > 1)
        .join(members, "doc_id")
        .select("doc_id", "representative_id")
    )
    roots = connected_components(
        link_summaries.select("doc_id", "root").union(bridge_edges)
    )
    filled_members = members.withColumn(
        "representative_id", coalesce("representative_id", "doc_id")
    )
    roots = roots.withColumnRenamed("node", "representative_id")
    return join_lookup(filled_members, roots, "representative_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "representative_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "representative_id",
    )


@keeps_only_result
def similar_pairs(
    docs: DataFrame,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each similar pair of distinct sets once, as ``left_id``, ``right_id`` and ``jaccard``.

    The ids are the sets' representatives, lower id first. :func:`similarity_classes` returns their
    members and documents the edge cases. The output is quadratic in the number of near duplicates.
    """
    min_similarity = _as_fraction(threshold)
    corpus = _build_shingled_corpus(docs, min_similarity, width)
    crowds = corpus.crowds.withColumn("clique", lit(None).cast("long"))
    return group_by_tile_pair(corpus.others, crowds).applyInArrow(
        lambda key, rows: _find_similar_pairs(min_similarity, key, rows),
        "left_id long, right_id long, jaccard double",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster, preserving all columns.

    Ties on that id are broken by the lexicographically greatest text. Rows with a null id are all
    kept, as are documents without words, which match no other document.
    """
    duplicate_ids = _find_duplicate_ids(docs, threshold, width)
    deduplicated = join_by_shuffle(docs, duplicate_ids, "doc_id", "left_anti")
    keep_one_ids = duplicate_ids.where(col("stay") > 0)
    if not keep_one_ids.isEmpty():
        row_number_col = temp_column_name()
        window = Window.partitionBy("doc_id").orderBy(desc("text"))
        deduplicated = deduplicated.union(
            join_lookup(docs, keep_one_ids, "doc_id", "left_semi")
            .withColumn(row_number_col, row_number().over(window))
            .where(col(row_number_col) == 1)
            .drop(row_number_col)
        )
    return deduplicated.to(docs.schema)


@keeps_only_result
def _find_duplicate_ids(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return the ids that have rows to drop, with the number of rows to keep (0 or 1) as ``stay``."""
    row_counts = docs.groupBy("doc_id").count()
    rows_to_keep = (col("doc_id") == col("component_id")).cast("int").alias("stay")
    keep_counts = (
        similarity_classes(docs, threshold, width)
        .select("doc_id", rows_to_keep)
        .distinct()
    )
    return (
        keep_counts.join(row_counts, "doc_id")
        .where(col("count") > col("stay"))
        .drop("count")
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_shingled_corpus(
    docs: DataFrame, threshold: Fraction, width: int
) -> _ShingledCorpus:
    texts = docs.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull()
    )
    documents, common_shingles = profile_shingle_sets(texts, width)
    sets = materialize(
        documents.where(col("n_shingles") > 0)
        .groupBy(*DIGEST_COLUMNS, "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count_distinct("doc_id").alias("copies"))
    )
    candidates = drop_singleton_blocks(
        materialize(
            assign_candidate_blocks(texts, sets, common_shingles, width, threshold)
        )
    )
    shingled = materialize(
        join_by_shuffle(texts, candidates, "doc_id")
        .select(*candidates.columns, "text")
        .mapInArrow(
            partial(_with_shingles, width),
            f"{candidates.schema.toDDL()}, shingles binary",
        )
    )
    return _ShingledCorpus(
        documents,
        sets,
        shingled.where("crowd IS NULL"),
        shingled.where("crowd IS NOT NULL"),
    )


def _summarize_cliques(crowds: DataFrame) -> DataFrame:
    """Summarize links within cliques like :func:`_summarize_links`; these need no comparisons."""
    members = (
        crowds.select("clique", "doc_id", *DIGEST_COLUMNS, "copies").dropna().distinct()
    )
    cliques = members.groupBy("clique").agg(F.min("doc_id"), F.sum("copies"))
    return join_lookup(
        members, cliques.toDF("clique", "root", "documents"), "clique"
    ).select(
        "doc_id",
        *DIGEST_COLUMNS,
        "root",
        (col("documents") - col("copies")).alias("links"),
    )


def _stack_digests(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([rows[name].to_numpy() for name in DIGEST_COLUMNS], axis=1)


def _with_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its shingle set, dropping an id's duplicate rows and other texts."""
    for rows in slice_text_batches(batches):
        sets = compute_shingle_sets(rows["text"], width)
        digests = compute_set_digests(sets)
        matching_indices = np.flatnonzero((digests == _stack_digests(rows)).all(axis=1))
        if len(
            unique_indices := matching_indices[
                unique_digest_indices(digests[matching_indices])
            ]
        ):
            sets = [sets[row] for row in unique_indices]
            shingles = to_binary_array(
                np.concatenate(sets),
                offsets([len(shingle_set) for shingle_set in sets]),
            )
            yield rows.drop_columns("text").take(unique_indices).append_column(
                "shingles", shingles
            )


def _join_tiles(
    threshold: Fraction, key: tuple, rows: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    """Join two tiles, returning their distinct sets and each link's two row indices and overlap.

    Each link is emitted once, in the lowest block its sets share. Links within a clique are skipped.
    """
    block, low_tile, high_tile = (part.as_py() for part in key)
    rows = rows.take(unique_digest_indices(_stack_digests(rows))).sort_by("tile")
    sets = [
        np.frombuffer(shingles, np.int64) for shingles in rows["shingles"].to_numpy()
    ]
    tiles = rows["tile"].to_numpy()
    cliques = rows["clique"].fill_null(0).to_numpy()
    has_no_clique = rows["clique"].is_null().to_numpy()
    lower_blocks = [
        [block_id for block_id in row_blocks if block_id < block]
        for row_blocks in rows["blocks"].to_pylist()
    ]
    rows_by_block: dict[int, list[int]] = {}
    for row, row_blocks in enumerate(lower_blocks):
        for block_id in row_blocks:
            rows_by_block.setdefault(block_id, []).append(row)
    links = [np.empty((3, 0), np.int64)]
    build_rows = np.flatnonzero(tiles == high_tile)
    probe_rows = np.flatnonzero(tiles == low_tile)
    for row, matches, overlaps in join_sets(sets, build_rows, probe_rows, threshold):
        is_new = (cliques != cliques[row]) | has_no_clique | has_no_clique[row]
        for block_id in lower_blocks[row]:
            is_new[rows_by_block[block_id]] = False
        row_links = np.stack([np.full(len(matches), row), matches, overlaps])
        links.append(row_links[:, is_new[matches]])
    return rows, np.concatenate(links, axis=1)


def _summarize_links(threshold: Fraction, key: tuple, tile_pair: pa.Table) -> pa.Table:
    """Return each linked set's linked-document count and lowest reachable id in this tile pair."""
    rows, (left, right, _) = _join_tiles(threshold, key, tile_pair)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.bincount(src, rows["copies"].to_numpy()[dst], len(rows)).astype(
        np.int64
    )
    ids = rows["doc_id"].to_numpy()
    id_order = np.argsort(ids)
    root_ranks = np.argsort(id_order)
    while (root_ranks[left] != root_ranks[right]).any():
        np.minimum.at(root_ranks, src, root_ranks[dst])
        root_ranks = root_ranks[id_order[root_ranks]]
    key_columns = {name: rows[name] for name in ("doc_id", *DIGEST_COLUMNS)}
    return pa.table(
        {**key_columns, "root": ids[id_order[root_ranks]], "links": link_counts}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    threshold: Fraction, key: tuple, tile_pair: pa.Table
) -> pa.Table:
    rows, (left, right, overlap) = _join_tiles(threshold, key, tile_pair)
    ids = rows["doc_id"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    return pa.table(
        {
            "left_id": np.minimum(ids[left], ids[right]),
            "right_id": np.maximum(ids[left], ids[right]),
            "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
        }
    )
