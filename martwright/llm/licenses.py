"""Detect license notices, including reworded or rewrapped ones, with an exact set-similarity join.

A *token* is a word bigram. Texts are split into *blocks* with 50% overlap, so any passage of up to
``stride`` tokens fits entirely within one block. A block matches a template if it contains at least
a ``containment`` fraction of the template's distinct tokens. The join applies the PPJoin filters
(Xiao et al., 2008), with tokens ordered by corpus frequency, rarest first:

* length: a block with fewer tokens than the template's minimum overlap cannot match;
* prefix: a match must contain one of the template's first ``size - min_overlap + 1`` tokens;
* position: from that token on, the block must have at least ``min_overlap`` tokens left.

Remaining candidates are verified exactly. Texts are scanned once, using only built-in functions,
and only template token positions are stored and shuffled. Broadcast size is bounded by the templates.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from martwright.llm.documents import text_hash
from martwright.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from martwright.llm.words import alphanumeric_words
from martwright.operators.frames import literal_table, with_columns_evaluated_once
from martwright.sources.scratch import keeps_only_result, materialize

MIN_STRIDE = 48
_DOCUMENT_KEY = ["doc_id", "text_key"]


@keeps_only_result
def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    containment: float = 0.8,
    stride: int | None = None,
) -> DataFrame:
    """Return one row per document with its ``n_words`` and matched license phrases and notices.

    ``phrases`` lists the zero-based ``word`` index and ``label`` of each occurrence of a lowercase
    phrase. ``notices`` lists each matching block: the ``word`` index of its first template token,
    the ``label`` and the ``containment``. Both arrays are sorted by word index.

    A null text has no words, duplicate rows count once, and a null id is treated as a regular id.
    An id with several distinct texts gets a row for each. Templates need at least two words.
    ``stride`` defaults to the longest template's length, at least ``MIN_STRIDE``, so that every
    template fits in a block.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    template_tokens = materialize(_tokenize_templates(docs.sparkSession, templates))
    stride = (
        stride
        or template_tokens.agg(greatest(F.max("n_words"), lit(MIN_STRIDE))).first()[0]
    )
    positions = materialize(_find_match_positions(docs, template_tokens, phrases))
    notices = _find_matching_blocks(
        positions.where("token IS NOT NULL"), template_tokens, containment, stride
    )
    phrase_matches = transform(
        "phrases", lambda label: struct("word", label.alias("label"))
    )
    return (
        positions.where((col("word") == 0) | (size("phrases") > 0))
        .select(*_DOCUMENT_KEY, "n_words", phrase_matches.alias("phrases"))
        .unionByName(notices, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(flatten(collect_set("phrases"))).alias("phrases"),
            sort_array(collect_set("notice")).alias("notices"),
        )
        .drop("text_key")
    )


def _explode_word_ngrams(df: DataFrame, ngram_size: int = 2) -> DataFrame:
    """Explode ``text`` into a row per word, with the n-gram starting at that word in ``run``.

    A text without words still produces one row.
    """
    tokenized = with_columns_evaluated_once(df, words=alphanumeric_words("text"))
    word_count = size("words")
    passthrough_cols = df.drop("text").columns
    shifted = (
        F.slice("words", offset + 1, word_count).alias(f"at_{offset}")
        for offset in range(ngram_size)
    )
    return (
        tokenized.select(
            *passthrough_cols,
            word_count.cast("long").alias("n_words"),
            arrays_zip(*shifted).alias("all"),
        )
        .select(
            *passthrough_cols, "n_words", posexplode_outer("all").alias("word", "run")
        )
        .withColumn("word", coalesce("word", lit(0)).cast("long"))
        .withColumns({"first": col("run.at_0"), "second": col("run.at_1")})
    )


def _tokenize_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each template's distinct tokens, along with its ``n_words``."""
    labelled_texts = [
        (label, text) for label, texts in templates.items() for text in texts
    ]
    rows = [
        {"template": template_id, "label": label, "text": text}
        for template_id, (label, text) in enumerate(labelled_texts)
    ]
    return (
        _explode_word_ngrams(
            literal_table(spark, rows, "template int, label string, text string")
        )
        .where(col("second").isNotNull())
        .select("template", "label", "n_words", "first", "second")
        .distinct()
        .withColumn("token", concat_ws(" ", "first", "second"))
    )


def _find_match_positions(
    docs: DataFrame, template_tokens: DataFrame, phrases: Mapping[str, str]
) -> DataFrame:
    """Return the word positions where a template token or phrase starts, plus each document's first."""

    def starts_with_phrase(phrase: str) -> Column:
        words = enumerate(phrase.split())
        return reduce(and_, (col(f"run.at_{offset}") == word for offset, word in words))

    tokens = broadcast(template_tokens.select("first", "second", "token").distinct())
    labels = array(
        *(when(starts_with_phrase(phrase), label) for phrase, label in phrases.items())
    )
    is_relevant = reduce(
        or_,
        map(starts_with_phrase, phrases),
        (col("word") == 0) | col("token").isNotNull(),
    )
    ngram_size = max([2, *(len(phrase.split()) for phrase in phrases)])
    return (
        _explode_word_ngrams(
            docs.select("doc_id", text_hash("text").alias("text_key"), "text"),
            ngram_size,
        )
        .join(tokens, ["first", "second"], "left")
        .where(is_relevant)
        .withColumn("phrases", array_compact(labels.cast("array<string>")))
        .select(*_DOCUMENT_KEY, "n_words", "word", "token", "phrases")
    )


def _find_matching_blocks(
    positions: DataFrame, template_tokens: DataFrame, containment: float, stride: int
) -> DataFrame:
    """Return a ``notice`` for each block and template pair that meets the containment threshold."""
    frequencies = broadcast(materialize(positions.groupBy("token").count()))
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "token")
    min_overlap = ceil(F.round(size("wanted") * containment, 6))
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    prefixes = (
        template_tokens.join(frequencies, "token", "left")
        .groupBy("template", "label")
        .agg(sort_array(collect_set(sort_key)).token.alias("wanted"))
        .withColumn("needed", greatest(min_overlap, lit(1)).cast("int"))
        .withColumn("token", explode(prefix))
    )
    stride_index = floor(col("word") / stride)
    blocks = (
        positions.join(frequencies, "token")
        .withColumn(
            "block", explode(sequence(greatest(stride_index - 1, lit(0)), stride_index))
        )
        .groupBy(*_DOCUMENT_KEY, "block")
        .agg(sort_array(collect_set(struct("count", "token", "word"))).alias("places"))
    )
    overlap = size(array_intersect("held", "wanted"))
    matched_positions = F.filter(
        "places", lambda position: array_contains("wanted", position.token)
    )
    notice = struct(
        array_min(matched_positions.word).alias("word"),
        "label",
        (overlap / size("wanted")).alias("containment"),
    )
    return (
        with_columns_evaluated_once(blocks, held=array_distinct("places.token"))
        .select("*", posexplode("held").alias("position", "token"))
        .join(broadcast(prefixes), "token")
        .where(size("held") >= col("needed"))
        .where(size("held") - col("position") >= col("needed"))
        .where(overlap >= col("needed"))
        .select(*_DOCUMENT_KEY, notice.alias("notice"))
    )
