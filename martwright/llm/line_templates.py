"""Remove boilerplate: lines that recur across documents, verbatim or with variable fields.

Lines are parsed like log messages, using the fixed-depth tree of Drain (He et al., 2017):

1. A line is split on ASCII whitespace. Tokens containing a digit, ``@`` or ``://`` are masked as
   ``<*>``, unless they are the majority, as in a numeric table. The result is the line's *shape*.
2. Its token count and leading tokens determine its *leaf*.
3. Within a leaf, a token's *support* is the number of lines that have it at the same position. The
   line's *level* is the support reached by a ``similarity`` fraction of its tokens. Tokens with at
   most half that support are variable fields and are also masked. The result is its *template*.

The original Drain compares each line with earlier lines in its leaf, which is order-dependent and
needs the whole leaf in one partition. Counting avoids both: regular leaves are counted within a
task and skewed (hot) leaves by a distributed aggregation. Both paths produce the same templates.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    lit,
    posexplode,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from martwright.llm.batches import (
    offsets,
    find_run_starts,
    slice_text_batches,
    to_utf8_bytes,
)
from martwright.llm.documents import remove_spans, text_hash
from martwright.llm.set_sketches import SKETCH_TYPE, sketch_similarity, compute_sketches
from martwright.operators.frames import temp_column_name, with_columns_evaluated_once
from martwright.operators.joins import hot_keys, join_by_shuffle, join_lookup
from martwright.sources.scratch import keeps_only_result, materialize

WILDCARD = "<*>"
_VARIABLE_TOKEN_PATTERN = re.compile(rb"[0-9@]|://")
# Flags the bytes that can make a line's shape differ from the raw line.
_IRREGULAR_BYTE_TABLE = bytes.maketrans(b"0123456789@:\t\v\f\r", b"0" * 16)
_SHAPE_KEY = ["leaf", "shape_id"]
_ROWS_PER_BATCH = 4096
_Counts = TypeVar("_Counts", int, np.ndarray, Column)


@dataclass(frozen=True)
class TemplateRules:
    """Settings for grouping lines into templates and classifying templates as boilerplate.

    A template is recurring if it appears in at least ``min_documents`` documents. Lines with more
    than ``long_tokens`` tokens are unlikely to match by chance, so they need only
    ``min_documents_if_long``. Distinguishing variable fields from edits requires ``min_documents``
    lines regardless of length; with fewer, a line's shape is used as its template.

    Exact duplicates of a document count once toward ``min_documents``; removing them is left to
    document deduplication. With ``keep_first``, the document with the lowest id and its exact
    duplicates keep their lines, so that no template is removed from the corpus entirely.

    Near duplicates would be reduced to their edited lines and no longer be detected as duplicates.
    If document deduplication runs downstream, set ``copies_from``: a text also keeps the line if
    its estimated shingle similarity to the template's first document meets this threshold.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    keep_first: bool = True
    copies_from: float | None = None
    long_tokens: int = 50
    min_documents_if_long: int = 2

    def __post_init__(self) -> None:
        if self.copies_from is not None and not (
            self.keep_first and 0 < self.copies_from <= 1
        ):
            raise ValueError(
                "copies_from needs keep_first, and must be above 0 and at most 1"
            )

    def recurs(self, documents: _Counts, tokens: _Counts) -> _Counts:
        """Return whether a template with these document and token counts is recurring."""
        meets_long_threshold = (tokens > self.long_tokens) & (
            documents >= self.min_documents_if_long
        )
        return meets_long_threshold | (documents >= self.min_documents)


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), count_as: str | None = None
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, along with one newline each.

    All rows are returned, including duplicates, with ``n_chars`` updated and other columns unchanged.
    ``count_as`` adds or replaces a column with the number of lines removed. Blank lines and null
    texts are preserved, and a text that is all boilerplate becomes empty. Null ids sort last.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    boilerplate_spans = _find_boilerplate_spans(docs, rules).toDF(key_col, spans_col)
    docs_with_spans = join_by_shuffle(
        docs.withColumn(key_col, text_hash("text")), boilerplate_spans, key_col, "left"
    )
    cleaned = remove_spans(docs_with_spans, col(spans_col))
    if count_as:
        cleaned = cleaned.withColumn(count_as, coalesce(array_size(spans_col), lit(0)))
    return cleaned.drop(key_col, spans_col)


@keeps_only_result
def recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each recurring ``template`` with its ``n_documents`` and ``first_doc_id``."""
    occurrences, templates = _find_template_occurrences(docs, rules)
    template_texts = templates.select("template_id", "template").distinct()
    return (
        _find_recurring_templates(occurrences, rules)
        .join(template_texts, "template_id")
        .select("template", "n_documents", col("first.doc_id").alias("first_doc_id"))
    )


@keeps_only_result
def _find_boilerplate_spans(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the spans to remove for each distinct text that has lines to drop."""
    occurrences, _ = _find_template_occurrences(docs, rules)
    lines_to_drop = join_lookup(
        occurrences, _find_recurring_templates(occurrences, rules), "template_id"
    )
    if rules.keep_first:
        lines_to_drop = lines_to_drop.where(col("key") != col("first.key"))
    if rules.copies_from:
        similarity = sketch_similarity(col("sketch"), col("first.sketch"))
        lines_to_drop = lines_to_drop.where(similarity < rules.copies_from)
    lines = sort_array(collect_set(struct("start", "end", "is_last")), asc=False)
    lines_by_text = lines_to_drop.groupBy("key").agg(lines.alias("lines"))

    # Each span includes its trailing newline. A run of lines ending the text removes the preceding one.
    last_line = col("lines")[0]
    tail_start = aggregate(
        "lines",
        when(last_line.is_last, last_line.start),
        lambda start, line: when(line.end + 1 == start, line.start).otherwise(start),
    )
    spans = transform(
        reverse("lines"),
        lambda line: struct(
            when(line.start == col("tail"), greatest(line.start - 1, lit(0)))
            .otherwise(line.start)
            .alias("start"),
            (line.end + 1).alias("end"),
        ),
    )
    return with_columns_evaluated_once(lines_by_text, tail=tail_start).select(
        "key", spans.alias("spans")
    )


def _find_template_occurrences(
    docs: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of lines whose template may recur, and the shape-to-template mapping."""
    keyed_docs = docs.select(text_hash("text").alias("key"), "doc_id", "text")
    span_schema = "start int, end int, is_last boolean, leaf long, shape_id long"
    schema = f"{keyed_docs.drop('text').schema.toDDL()}, {span_schema}"
    if rules.copies_from:
        schema += f", sketch {SKETCH_TYPE}"
    lines = materialize(
        keyed_docs.mapInArrow(partial(_extract_line_spans, rules), schema)
    )
    templates = materialize(
        _mine_templates(docs, materialize(hot_keys(lines, ["leaf"])), rules)
    )
    return (
        materialize(join_lookup(lines, templates.drop("template"), _SHAPE_KEY)),
        templates,
    )


def _find_recurring_templates(
    occurrences: DataFrame, rules: TemplateRules
) -> DataFrame:
    text_key_cols = ["key", "sketch"] if rules.copies_from else ["key"]
    per_text = occurrences.groupBy("template_id", "tokens", *text_key_cols).agg(
        F.min("doc_id").alias("doc_id")
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *text_key_cols)
    return (
        per_text.groupBy("template_id", "tokens")
        .agg(count("*").alias("n_documents"), F.min(sort_key).alias("first"))
        .where(rules.recurs(col("n_documents"), col("tokens")))
        .drop("tokens")
    )


def _mine_templates(
    docs: DataFrame, hot_leaves: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the template of each shape that recurs or whose level reaches ``min_documents``."""
    hot_leaf_flags = broadcast(hot_leaves.select("leaf", lit(True).alias("crowded")))
    shape_schema = "leaf long, shape_id long, shape string, lines long"
    shape_counts = (
        docs.select("text")
        .mapInArrow(partial(_count_shapes, rules), f"{shape_schema}, tokens int")
        .join(hot_leaf_flags, "leaf", "left")
        .repartition("leaf", when(col("crowded"), col("shape_id")))
        .sortWithinPartitions("leaf")
        .mapInArrow(
            partial(_count_supports_in_leaves, rules),
            f"{shape_schema}, supports array<long>",
        )
    )
    first_pass = materialize(_generalize_shapes(shape_counts, rules))
    is_unresolved = col("template").isNull()
    hot_leaf_templates = _generalize_shapes(
        _count_supports_across_tasks(first_pass.where(is_unresolved)), rules
    )
    return (
        first_pass.where(~is_unresolved)
        .unionByName(hot_leaf_templates)
        .select(
            *_SHAPE_KEY, "tokens", "template", xxhash64("template").alias("template_id")
        )
    )


def _generalize_shapes(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Replace each shape that has ``supports`` with its template, passing the others through."""
    token_count = array_size("supports")
    min_matching_tokens = ceil(F.round(token_count * rules.similarity, 6)).cast("int")
    level = get(
        sort_array("supports", asc=False), greatest(min_matching_tokens - 1, lit(0))
    )
    is_rare = col("level") < rules.min_documents
    effective_level = when(is_rare, 0).otherwise(col("level"))
    template_tokens = zip_with(
        split("shape", " "),
        "supports",
        lambda token, support: when(2 * support > effective_level, token).otherwise(
            WILDCARD
        ),
    )
    is_unresolved = col("supports").isNull()
    return (
        with_columns_evaluated_once(shapes, level=level)
        .where(is_unresolved | ~is_rare | rules.recurs(col("lines"), token_count))
        .select(
            *_SHAPE_KEY,
            "lines",
            token_count.alias("tokens"),
            when(is_unresolved, col("shape")).alias("shape"),
            when(~is_unresolved, array_join(template_tokens, " ")).alias("template"),
        )
    )


def _count_supports_across_tasks(shapes: DataFrame) -> DataFrame:
    """Compute ``supports`` for shapes whose leaf is too large for a single task."""
    token_key = ["leaf", "position", "token"]
    tokens = shapes.select(*_SHAPE_KEY, "lines", posexplode(split("shape", " ")))
    tokens = tokens.withColumnsRenamed({"pos": "position", "col": "token"})
    supports = tokens.groupBy(*token_key).agg(F.sum("lines").alias("support"))
    ordered_tokens = sort_array(collect_list(struct("position", "token", "support")))
    return (
        join_lookup(tokens, supports, token_key)
        .groupBy(*_SHAPE_KEY, "lines")
        .agg(
            array_join(ordered_tokens.token, " ").alias("shape"),
            ordered_tokens.support.alias("supports"),
        )
    )


def _to_line_shape(line: bytes) -> bytes:
    """Normalize whitespace and mask variable tokens.

    Most lines need neither, and checking for that is much cheaper than tokenizing them.
    """
    if not (b"0" in line.translate(_IRREGULAR_BYTE_TABLE) or b"  " in line):
        return line.strip()
    tokens, wildcard = line.split(), WILDCARD.encode()
    masked = [
        wildcard if _VARIABLE_TOKEN_PATTERN.search(token) else token for token in tokens
    ]
    return b" ".join(masked if 2 * masked.count(wildcard) <= len(tokens) else tokens)


def _count_tokens(shapes: Collection[bytes]) -> np.ndarray:
    return np.fromiter((shape.count(b" ") + 1 for shape in shapes), np.int32)


def _hash_shape_keys(
    rules: TemplateRules, shapes: Collection[bytes], tokens: np.ndarray
) -> dict[str, np.ndarray]:
    depth = rules.leading_tokens
    prefixes = (b" ".join(shape.split(b" ", depth)[:depth]) for shape in shapes)
    leaf_hashes = map(xxh3_64_intdigest, prefixes, tokens.tolist())
    hashes = zip(_SHAPE_KEY, (leaf_hashes, map(xxh3_64_intdigest, shapes)))
    return {
        name: np.fromiter(values, np.uint64).view(np.int64) for name, values in hashes
    }


def _extract_line_spans(
    rules: TemplateRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-blank line, with its byte offsets."""
    for docs in slice_text_batches(batches):
        doc_lines = pc.split_pattern(docs["text"].fill_null(""), "\n")
        lines = doc_lines.flatten()
        doc_offsets = doc_lines.offsets.to_numpy()
        doc_indices = doc_lines.value_parent_indices().to_numpy()
        starts = offsets(pc.binary_length(lines).to_numpy() + 1)
        shapes = list(map(_to_line_shape, to_utf8_bytes(lines)))
        columns = {
            **{name: docs[name].take(doc_indices) for name in ("key", "doc_id")},
            "start": (starts[:-1] - starts[doc_offsets[doc_indices]]).astype(np.int32),
            "end": (starts[1:] - 1 - starts[doc_offsets[doc_indices]]).astype(np.int32),
            "is_last": np.diff(doc_indices, append=-1) != 0,
            **_hash_shape_keys(rules, shapes, _count_tokens(shapes)),
        }
        if rules.copies_from:
            columns["sketch"] = compute_sketches(docs["text"]).take(doc_indices)
        yield pa.record_batch(columns).filter(np.fromiter(map(bool, shapes), bool))


def _count_shapes(
    rules: TemplateRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each shape, pre-aggregated to one row per shape and slice."""
    for docs in slice_text_batches(batches):
        shapes_per_doc = (
            set(map(_to_line_shape, text.split(b"\n")))
            for text in to_utf8_bytes(docs["text"])
        )
        counts = Counter(filter(None, chain.from_iterable(shapes_per_doc)))
        shapes = pa.array(list(counts), pa.string())
        line_counts = np.fromiter(counts.values(), np.int64)
        token_counts = _count_tokens(counts)
        keys = _hash_shape_keys(rules, counts, token_counts)
        yield pa.record_batch(
            {**keys, "shape": shapes, "lines": line_counts, "tokens": token_counts}
        )


def _filter_candidate_leaves(
    rules: TemplateRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the rows of leaves that have enough lines to recur or may span batches or tasks."""
    for batch in filter(len, batches):
        starts = find_run_starts(batch["leaf"].to_numpy())
        is_candidate = rules.recurs(
            np.add.reduceat(batch["lines"].to_numpy(), starts),
            batch["tokens"].to_numpy()[starts],
        )
        is_candidate[[0, -1]] = True
        is_hot = batch["crowded"].is_valid().to_numpy(False)
        candidates = batch.filter(
            is_hot | is_candidate.repeat(np.diff(starts, append=len(batch)))
        )
        yield from zip(
            *(column.to_numpy(False).tolist() for column in candidates.columns)
        )


def _count_supports_in_leaves(
    rules: TemplateRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute ``supports`` per shape, or null for hot leaves. The input must be sorted by leaf."""
    field_types = {
        "shape": pa.string(),
        "lines": pa.int64(),
        "supports": pa.list_(pa.int64()),
    }
    row_type = pa.struct({**dict.fromkeys(_SHAPE_KEY, pa.int64()), **field_types})
    buffer: list[tuple] = []
    leaves = groupby(_filter_candidate_leaves(rules, batches), itemgetter(0, -2, -1))
    for (leaf, token_count, is_hot), leaf_rows in leaves:
        shape_counts: dict[tuple[int, str], int] = {}
        for _, shape_id, shape, line_count, _, _ in leaf_rows:
            shape_counts[shape_id, shape] = (
                shape_counts.get((shape_id, shape), 0) + line_count
            )
        if is_hot:
            buffer += [
                (leaf, *shape, line_count, None)
                for shape, line_count in shape_counts.items()
            ]
        elif rules.recurs(sum(shape_counts.values()), token_count):
            supports = _compute_supports(
                [shape for _, shape in shape_counts], list(shape_counts.values())
            )
            buffer += [
                (leaf, *shape, shape_counts[shape], shape_supports)
                for shape, shape_supports in zip(shape_counts, supports)
            ]
        if len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer = []
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))


def _compute_supports(shapes: list[str], weights: list[int]) -> list[list[int]]:
    if len(shapes) == 1:
        return [weights * (shapes[0].count(" ") + 1)]
    supports_by_position = []
    for tokens in zip(*(shape.split(" ") for shape in shapes)):
        support = dict.fromkeys(tokens, 0)
        if len(support) == len(tokens):
            supports_by_position.append(weights)
            continue
        for token, weight in zip(tokens, weights):
            support[token] += weight
        supports_by_position.append([support[token] for token in tokens])
    return list(map(list, zip(*supports_by_position)))
