"""Detect and remove passages of a training corpus that also appear in a benchmark.

Each task splits its documents into shards, builds an ``FmIndex`` over each shard's words, and runs
a backward search for all *windows*: the word 13-grams of each benchmark item, or the whole item if
it is shorter. Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased.
Matching is exact, with no hashing, and the corpus is never shuffled.

The benchmark is sent to the tasks in blocks of bounded size. Each block requires one pass over the
corpus, and each pass merges its matches with those of the previous passes.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from martwright.llm.batches import find_run_starts, concat_ranges, make_text_udf
from martwright.llm.documents import remove_spans
from martwright.llm.fm_index import FmIndex
from martwright.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    word_spans,
)
from martwright.operators.frames import temp_column_name, with_columns_evaluated_once
from martwright.sources.scratch import materialize, release

WINDOW_WORDS = 13
# A document is contaminated if at least 1/N of its words are matched.
CONTAMINATION_THRESHOLD_DENOMINATOR = 20

# Reserved symbols precede the shard's word ids. _ABSENT_WORD never occurs in the shard.
_END, _BETWEEN_TEXTS, _ABSENT_WORD, _FIRST_WORD = range(4)

_SPAN_FIELDS = ("start", "end", "first_word", "n_words")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_SEARCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items. Window ``i`` is in ``items[i]`` and ends before ``ends[i]``."""

    item_ids: pa.Array
    words: TokenizedTexts
    items: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str = "contamination",
    window: int = WINDOW_WORDS,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add or replace a struct column ``name`` describing each text's overlap with ``benchmark``.

    Its fields are ``n_words``; ``n_hit``, the number of words covered by a matching window; the
    sorted ``item_ids`` of those windows, as strings; ``contaminated``; and the removal ``spans``,
    with overlapping and adjacent matches merged. Each span has ``start`` and ``end`` as UTF-8 byte
    offsets, plus ``first_word`` and ``n_words``.

    Rows are evaluated independently, regardless of id. Null texts in either input have no words.
    Items with a null id produce matches but are not listed; duplicate item ids are listed once. A
    block holds about ``block_bytes`` of benchmark text. Larger shards suit larger benchmarks; each
    shard uses about 25 times ``shard_bytes`` of memory.
    """
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0]
    num_blocks = ceil((total_bytes or 1) / block_bytes)
    return_type = (
        f"struct<n_words: long, item_ids: array<string>, spans: {_SPANS_TYPE}>"
    )
    spans = array().cast(_SPANS_TYPE)
    item_ids = array().cast("array<string>")
    match_col = temp_column_name()
    result_df, materialized_dfs = docs, []
    for block_index in range(num_blocks):
        if block_index:
            result_df = materialize(result_df)
            release(*materialized_dfs)
            spans = col(name).spans
            item_ids = col(name).item_ids
            materialized_dfs = [result_df]
        block = _build_benchmark_block(
            items_df.where(
                pmod(xxhash64("item_id", "text"), num_blocks) == block_index
            ),
            window,
        )
        search_udf = make_text_udf(
            partial(_search_shard, block), return_type, shard_bytes
        )
        searched_df = with_columns_evaluated_once(
            result_df, **{match_col: search_udf("text", spans)}
        )
        result_df = searched_df.withColumn(
            name, _build_contamination_struct(col(match_col), item_ids)
        ).drop(match_col)
    return result_df


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the rest.

    ``n_chars`` is recomputed; other columns, null texts and duplicate rows are preserved.
    ``options`` are passed to :func:`with_contamination`.
    """
    temp_col = temp_column_name()
    flagged_df = with_contamination(docs, benchmark, temp_col, **options)
    return remove_spans(
        flagged_df.where(~col(temp_col).contaminated), col(temp_col).spans
    ).drop(temp_col)


def _build_contamination_struct(matches: Column, earlier_item_ids: Column) -> Column:
    n_hit = aggregate(
        matches.spans.n_words, lit(0).cast("long"), lambda total, n: total + n
    )
    return struct(
        matches.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        sort_array(array_union(earlier_item_ids, matches.item_ids)).alias("item_ids"),
        (
            (n_hit > 0)
            & (n_hit * CONTAMINATION_THRESHOLD_DENOMINATOR >= matches.n_words)
        ).alias("contaminated"),
        matches.spans.alias("spans"),
    )


def _build_benchmark_block(items_df: DataFrame, window: int) -> _BenchmarkBlock:
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    words = split_words(texts, NOT_ALPHANUMERIC)
    word_counts = np.diff(words.bounds)
    lengths = np.minimum(word_counts, window)
    window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(word_counts)), window_counts)
    ends = concat_ranges(words.bounds[:-1] + lengths, window_counts)
    return _BenchmarkBlock(item_ids, words, item_indices, ends, lengths[item_indices])


def _search_shard(
    block: _BenchmarkBlock, column: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    """Search a shard for the block's windows. Texts are deduplicated before indexing."""
    texts = column.fill_null("").dictionary_encode()
    spans_by_text = earlier_spans.take(
        np.unique(texts.indices, return_index=True)[1]
    ).to_pylist()
    words = split_words(texts.dictionary, NOT_ALPHANUMERIC)
    results = [
        {"n_words": n_words, "item_ids": [], "spans": spans}
        for n_words, spans in zip(np.diff(words.bounds).tolist(), spans_by_text)
    ]
    for text_index, starts, lengths, item_indices in _find_window_matches(block, words):
        matches = [
            (span["first_word"], span["n_words"]) for span in spans_by_text[text_index]
        ]
        matches += zip(starts.tolist(), lengths.tolist())
        results[text_index]["spans"] = _removal_spans(
            texts.dictionary[text_index].as_py(), matches
        )
        results[text_index]["item_ids"] = (
            block.item_ids.take(item_indices).drop_null().to_pylist()
        )
    return pa.array(results, _SEARCH_RESULT_TYPE).take(texts.indices)


def _find_window_matches(
    block: _BenchmarkBlock, shard: TokenizedTexts
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text index, start word offsets, lengths, item indices) for each text with matches."""
    symbols = np.insert(shard.ids + _FIRST_WORD, shard.bounds[1:], _BETWEEN_TEXTS)
    symbols[-1] = _END
    index = FmIndex(symbols, _FIRST_WORD + len(shard.vocabulary))
    shard_word_ids = pc.index_in(block.words.vocabulary, shard.vocabulary)
    query_symbols = (
        pc.add(shard_word_ids, _FIRST_WORD)
        .fill_null(_ABSENT_WORD)
        .to_numpy()[block.words.ids]
    )
    first_rows, counts = index.search(query_symbols, block.ends, block.lengths)

    # Deduplicate windows, such as instructions shared by many items, so each is located only once.
    windows = np.flatnonzero(counts)
    dedup_keys = (
        first_rows[windows] * (block.lengths.max(initial=0) + 1)
        + block.lengths[windows]
    )
    windows = windows[np.argsort(dedup_keys)]
    group_starts = find_run_starts(np.sort(dedup_keys))
    group_sizes = np.diff(group_starts, append=len(windows))
    unique_windows = windows[group_starts]
    positions = index.locate(
        concat_ranges(first_rows[unique_windows], counts[unique_windows])
    )
    groups = np.repeat(np.arange(len(unique_windows)), counts[unique_windows])[
        np.argsort(positions)
    ]
    positions.sort()

    text_starts = shard.bounds + np.arange(len(shard.bounds))
    match_offsets = positions.searchsorted(text_starts)
    for text_index in np.flatnonzero(np.diff(match_offsets)).tolist():
        match_slice = slice(match_offsets[text_index], match_offsets[text_index + 1])
        matched_groups = np.unique(groups[match_slice])
        item_indices = np.unique(
            block.items[
                windows[
                    concat_ranges(
                        group_starts[matched_groups], group_sizes[matched_groups]
                    )
                ]
            ]
        )
        lengths = block.lengths[unique_windows[groups[match_slice]]]
        yield text_index, positions[match_slice] - text_starts[
            text_index
        ], lengths, item_indices


def _removal_spans(text: str, matches: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[list[int]] = []
    for start, length in sorted(matches):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + length)
        else:
            merged.append([start, start + length])
    byte_starts, byte_ends = word_spans(text.encode(), NOT_ALPHANUMERIC)
    return [
        dict(
            zip(
                _SPAN_FIELDS,
                (byte_starts[start], byte_ends[end - 1], start, end - start),
            )
        )
        for start, end in merged
    ]
