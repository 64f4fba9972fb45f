from pathlib import Path

from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from martwright.llm.tokenization import read_piece_model
from martwright.sources.scratch import CHECKPOINT_SETTING, materialize
from tests.llm.support import (
    TEXT_SCHEMA,
    collect_sorted_by_id,
    make_near_duplicates,
    prose,
    words,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    benchmark_item = prose("item", 20)
    footer = "Share this story with a friend"
    clean_texts = {
        doc_id: prose(doc_id, 500 if doc_id == 29 else 80) for doc_id in range(30)
    }
    # Add synthetic spam, duplicates, boilerplate and leaked benchmark items.
    spam_texts = {
        doc_id: " | ".join(words(doc_id, 80)).upper() for doc_id in range(30, 50)
    }
    documents = {
        **clean_texts,
        **spam_texts,
        50: clean_texts[10],
        51: clean_texts[11] + " more",
        52: benchmark_item,
        53: footer,
    }
    documents |= {doc_id: f"{clean_texts[doc_id]}\n{footer}" for doc_id in range(6)}
    documents[29] = f"{clean_texts[29]} {benchmark_item}"
    labels = [(doc_id, int(doc_id in clean_texts)) for doc_id in range(50)]
    data_dir = write_corpus(
        tmp_path,
        documents=documents.items(),
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())

    rows = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    decode = SentencePieceProcessor(model_proto=read_piece_model()).decode
    decoded_texts = {row.doc_id: decode(row.token_ids) for row in rows}
    assert decoded_texts == {**clean_texts, 0: documents[0], 29: clean_texts[29] + " "}
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_keeps_one_of_many_near_duplicates_with_edits_in_different_lines(
    spark, tmp_path
):
    original, near_duplicates = make_near_duplicates(12)
    data_dir = write_corpus(tmp_path, documents=enumerate([*near_duplicates, original]))
    (row,) = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        SentencePieceProcessor(model_proto=read_piece_model()).decode(row.token_ids)
        == near_duplicates[0]
    )


def test_deduplicates_long_line_shared_by_texts_below_similarity_threshold(
    spark, tmp_path
):
    shared_line = prose("shared", 200)
    first_suffix = prose("first", 45)
    second_suffix = prose("second", 45)
    docs_df = create_df(
        spark,
        [(1, f"{shared_line}\n{first_suffix}"), (2, f"{shared_line}\n{second_suffix}")],
        TEXT_SCHEMA,
    )
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        assert all(shared_line in row.text for row in docs_df.collect())
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert collect_sorted_rows(docs_df) == [
        (1, f"{shared_line}\n{first_suffix}"),
        (2, second_suffix),
    ]


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "twice"), (4, "twice"), (None, "no id")]
    extra_columns = ["score", "spans", "component_id", "contamination", "token_ids"]
    docs_df = create_df(spark, rows, TEXT_SCHEMA).withColumns(
        dict.fromkeys(extra_columns, lit(7))
    )
    data_dir = write_corpus(tmp_path)
    expected_dtypes = docs_df.dtypes
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
    assert collect_sorted_rows(docs_df) == [
        (*row, *[7] * len(extra_columns)) for row in dict.fromkeys(rows)
    ]
    assert [
        row.round_trips for row in tokenize(spark, docs_df, data_dir).collect()
    ] == [True] * 5


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
