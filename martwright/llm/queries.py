"""Queries that run the corpus operators on a dataset directory, one row per document or page.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    crc32,
    greatest,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from martwright.llm.archive_reader import read_archives, resolve_revisits
from martwright.llm.archive_writer import write_archives
from martwright.llm.byte_network import Weights
from martwright.llm.character_model import fit_character_model, labelled_tokens
from martwright.llm.decontamination import with_contamination
from martwright.llm.jaccard import similarity_classes
from martwright.llm.language import fit_language_model, identify_language
from martwright.llm.licenses import scan_licenses
from martwright.llm.line_templates import drop_template_lines
from martwright.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, quality_score
from martwright.llm.secret_scan import (
    SECRET_RULES,
    KNOWN_SECRET_RULES,
    RANDOM_TOKEN_RULE,
    find_secrets,
)
from martwright.llm.tokenization import encode_with_round_trip_check, read_piece_model
from martwright.sources.dataset import table_path
from martwright.sources.scratch import (
    keeps_only_result,
    materialize,
    new_scratch_path,
    release,
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, e.g. for a deterministic holdout split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def fit_dataset_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Weights:
    """Train the quality classifier on the dataset's labels, holding out one fold of five."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(docs, labels.where(~in_fold(0, 5)))


def template_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count boilerplate lines, i.e. those whose template recurs across documents."""
    cleaned = drop_template_lines(
        read_corpus_table(spark, data_dir), count_as="n_lines_dropped"
    )
    return cleaned.select("doc_id", "text", "n_chars", "n_lines_dropped")


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each text as SentencePiece ids and flag whether it round-trips through decoding."""
    return encode_documents(
        read_corpus_table(spark, data_dir), read_piece_model(model_path)
    )


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips`` for each row.

    Null text is treated as empty.
    """
    return docs.select(
        "doc_id", encode_with_round_trip_check("text", model).alias("encoded")
    ).select(
        "doc_id",
        "encoded.token_ids",
        size("encoded.token_ids").cast("long").alias("n_tokens"),
        "encoded.round_trips",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover exact phrase matches only.
    ``score`` is the highest containment of any notice, 1 for an exact phrase, and 0 for no match.
    """

    def join_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrases = col("phrases")
    notices = col("notices")
    score = greatest(array_max(notices.containment), (size(phrases) > 0).cast("double"))
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases.word).alias("first_word"),
        array_max(phrases.word).alias("last_word"),
        join_labels(phrases.label).alias("base_labels"),
        join_labels(concat(phrases.label, notices.label)).alias("labels"),
        score.alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. Use the ``held_out`` rows to evaluate the model."""
    docs = read_corpus_table(spark, data_dir)
    score = quality_score("text", fit_dataset_quality_model(spark, docs, data_dir))
    return docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a count for each known kind.

    A span covers the full match, so an assignment runs from its keyword to the end of its value.
    ``base_sha256`` is the digest of that list excluding model-detected secrets, so it is stable
    when the model is retrained.
    """

    def join_spans(spans: Column) -> Column:
        return array_join(spans.text, ",")

    def count_kind(kind: str) -> Column:
        return count_if(col("kind") == kind).alias(f"n_{kind}")

    docs = read_corpus_table(spark, data_dir)
    samples = labelled_tokens(docs)
    secrets = find_secrets(docs, fit_character_model(samples))
    release(samples)
    rule_order = array_position(lit([rule.name for rule in SECRET_RULES]), col("kind"))
    span_text = concat_ws(":", "kind", "match_start", "end")
    span = struct("match_start", rule_order, span_text.alias("text"))
    known_spans, all_spans = (
        sort_array(collect_list(when(condition, span)))
        for condition in (
            col("kind") != RANDOM_TOKEN_RULE.name,
            col("kind").isNotNull(),
        )
    )
    return (
        secrets.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *(count_kind(rule.name) for rule in KNOWN_SECRET_RULES),
            sha2(join_spans(known_spans), 256).alias("base_sha256"),
            join_spans(all_spans).alias("spans"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    contamination = col("contamination")
    return with_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        contamination.n_words.alias("n_words"),
        contamination.n_hit.alias("n_hit"),
        size(contamination.item_ids).cast("long").alias("n_items"),
        sha2(array_join(contamination.item_ids, ","), 256).alias("items_sha256"),
        contamination.contaminated.alias("contaminated"),
        size(contamination.spans).cast("long").alias("n_spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a shingle Jaccard similarity of at least 0.75, and count edges."""
    return similarity_classes(read_corpus_table(spark, data_dir))


@keeps_only_result
def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages to the new directory ``output`` and return the records read back from it.

    Sizes and digests are computed from the bytes read. A revisit record reports those of the
    original response, with that response's page id in ``refers_to``.
    """
    archive_dir = output or new_scratch_path(spark)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = materialize(
        read_archives(spark, archive_dir).select(
            "page_id",
            "record_id",
            "record_type",
            "refers_to",
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Use the ``held_out`` quarter to evaluate the model."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = fit_language_model(docs.where(~col("held_out")))
    return docs.withColumn("found", identify_language("text", model)).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.bits_per_byte",
    )
