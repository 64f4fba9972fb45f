"""Compression-based language identification: pick the model with the shortest code length.

Training counts the byte n-grams of labelled texts in Spark and builds one ``ContextTree`` per
language. Prediction scores each full text against every tree and requires no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, octet_length

from martwright.llm.batches import (
    to_struct_array,
    make_text_udf,
    slice_text_batches,
    to_utf8_bytes,
)
from martwright.llm.context_tree import MAX_ORDER, ContextTree, extract_byte_ngrams
from martwright.llm.documents import hash_to_unit_interval
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import materialize, scratch_scope

UNDETERMINED_LANGUAGE = "und"


class LanguageModel(NamedTuple):
    order: int
    trees: dict[str, ContextTree]


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 << 20,
    max_grams: int = 5_000_000,
) -> LanguageModel:
    """Fit a context tree per ``lang`` on up to roughly ``sample_bytes`` of its distinct full texts.

    Texts are sampled by content hash and deduplicated. Rows with a null language or a null or empty
    text are ignored. The model is sent to every task, so one with more than ``max_grams`` distinct
    n-grams raises ``ValueError`` before it is collected; if so, lower ``order`` or ``sample_bytes``.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    labelled = docs.select("lang", "text").where(
        col("lang").isNotNull() & (col("text") != "")
    )
    sample_hash = hash_to_unit_interval("text")
    # Sample at least one text per language, even if it only has duplicates of a few texts.
    sample_fraction = greatest(
        sample_bytes / F.sum(octet_length("text")), F.min(sample_hash)
    )
    with scratch_scope():
        sample_fractions = labelled.groupBy("lang").agg(sample_fraction.alias("share"))
        ngram_counts = materialize(
            join_lookup(labelled, sample_fractions, "lang")
            .where(sample_hash <= col("share"))
            .select("lang", "text")
            .distinct()
            .mapInArrow(
                partial(_count_ngrams, order), "lang string, gram long, count long"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
        )
        if (size := ngram_counts.count()) > max_grams:
            raise ValueError(
                f"the model would have {size} grams, but max_grams is {max_grams}"
            )
        counts_table = ngram_counts.toArrow()
    trees = {}
    for lang in sorted(counts_table["lang"].unique().to_pylist()):
        lang_counts = counts_table.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            order, lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the most likely ``lang``, its probability ``score`` and ``bits_per_byte``.

    The prior is uniform, and ties are broken alphabetically. A high ``bits_per_byte`` indicates a
    language missing from the training data. If the text is null or has no letters, or the model has
    no languages, the result is ``und`` with score 0 and null ``bits_per_byte``.
    """
    return_type = "struct<lang: string, score: double, bits_per_byte: double>"
    return make_text_udf(partial(_identify_batch, model), return_type)(text)


def code_lengths(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Return each text's code length in bits, one column per language. Texts must be non-empty."""
    ngrams, text_offsets = extract_byte_ngrams(texts, model.order)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    byte_code_lengths = (
        tree.code_lengths(unique_ngrams)[indices] for tree in model.trees.values()
    )
    return np.stack(
        [np.add.reduceat(bits, text_offsets[:-1]) for bits in byte_code_lengths], axis=1
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        for lang in batch["lang"].unique():
            texts = to_utf8_bytes(batch["text"].filter(pc.equal(batch["lang"], lang)))
            ngrams, counts = (
                pa.array(extract_byte_ngrams(texts, order)[0]).value_counts().flatten()
            )
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})


def _identify_batch(model: LanguageModel, column: pa.Array) -> pa.Array:
    texts = column.fill_null("").to_pylist()
    langs = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.full(len(texts), np.nan)
    scorable_rows = [
        row for row, text in enumerate(texts) if any(map(str.isalpha, text))
    ]
    if scorable_rows and model.trees:
        encoded = [texts[row].encode() for row in scorable_rows]
        bits = code_lengths(model, encoded)
        min_bits = bits.min(axis=1)
        langs[scorable_rows] = np.array(list(model.trees), object)[bits.argmin(axis=1)]
        scores[scorable_rows] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[scorable_rows] = min_bits / [len(text) for text in encoded]
    return to_struct_array(
        lang=pa.array(langs, pa.string()),
        score=scores,
        bits_per_byte=pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
    )
