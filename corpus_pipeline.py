"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the previous stage's output documents, and the dataset folder. All but
the last preserve the input schema, including extra columns, and keep ``n_chars`` up to date. Every
stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py <dataset folder> <new output folder>
"""

import sys
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright import build_session
from martwright.llm.decontamination import decontaminate
from martwright.llm.jaccard import drop_near_duplicates
from martwright.llm.line_templates import TemplateRules, drop_template_lines
from martwright.llm.quality import drop_low_quality
from martwright.llm.queries import (
    fit_dataset_quality_model,
    encode_documents,
    read_corpus_table,
)
from martwright.llm.tokenization import read_piece_model
from martwright.operators.frames import temp_column_name
from martwright.sources.scratch import keeps_only_result, release, scratch_scope

# Two texts that are each 0.75 similar to the same original are at least this similar to each other.
DUPLICATE_SIMILARITY_THRESHOLD = 0.5
LONG_LINES_ONLY_RULES = TemplateRules(min_documents=sys.maxsize)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null text is scored as empty, and duplicates get the same result.
    """
    return drop_low_quality(docs, fit_dataset_quality_model(spark, docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents left blank. Null and blank inputs pass through.

    Lines shared between near-duplicates are preserved, so the next stage can still match them.
    """
    return _remove_recurring_lines(
        docs, TemplateRules(copies_from=DUPLICATE_SIMILARITY_THRESHOLD)
    )


def _remove_recurring_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    dropped_count_col = temp_column_name()
    cleaned_df = drop_template_lines(docs, rules, dropped_count_col)
    return cleaned_df.where(
        (col(dropped_count_col) == 0) | col("text").rlike(r"(?U)\S")
    ).drop(dropped_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Rows with no id or no words pass through. Candidates that the previous stage preserved but that
    turn out not to be near-duplicates have their shared long lines removed here.
    """
    return _remove_recurring_lines(
        keeps_only_result(drop_near_duplicates)(docs), LONG_LINES_ONLY_RULES
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Rows with null text pass through.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text and verify the decode round trip. Null text yields no tokens."""
    return encode_documents(docs, read_piece_model())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents.

    Each stage's output is materialized as Parquet in the shared scratch folder, so losing an
    executor only reruns its in-flight tasks. A stage's input is deleted once the stage completes.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "dataset", help="a folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the new Parquet folder for the token ids")
    arguments = parser.parse_args()
    with scratch_scope():
        run(build_session(), arguments.dataset).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
