import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martwright.llm.definitions import BENCHMARK_OVERLAP_SQL
from martwright.llm.decontamination import decontaminate, with_contamination
from martwright.llm.fm_index import FmIndex, WaveletTree, build_suffix_array
from martwright.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    TEXT_SCHEMA,
    assert_agrees_with_sql,
    collect_sorted_by_id,
    prose,
    create_texts_df,
    words,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows

BENCHMARK_WORDS = words("item", 30)
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:20])),
    (9, "Écu tax, DUE"),
    (None, "nameless item"),
    (3, "..."),
    (4, None),
]
DOCUMENTS = [
    *EDGE_CASE_TEXTS,
    " ".join(BENCHMARK_WORDS[:12]),
    " ".join(BENCHMARK_WORDS[12:]),
    "-".join(BENCHMARK_WORDS[2:25]).upper(),
    f"😀é {' '.join(BENCHMARK_WORDS[:13])} gap {' '.join(BENCHMARK_WORDS[17:])} Écu tax due. écu tax due",
    f"{prose('at the limit', 38)} nameless item",
    f"{prose('below it', 39)} nameless item",
    f"{prose('below it', 39)} nameless item",
    "echo " * 3000 + " ".join(BENCHMARK_WORDS),
]

token_sequences = st.lists(st.integers(1, 4), max_size=150).map(
    lambda values: np.array([*values, 0])
)


@settings(deadline=None)
@given(token_sequences)
def test_suffix_array_and_wavelet_tree_match_brute_force(symbols):
    positions = np.arange(len(symbols))
    assert list(build_suffix_array(symbols)) == sorted(
        positions, key=lambda pos: list(symbols[pos:])
    )
    tree = WaveletTree(symbols, 5)
    assert list(tree[positions]) == list(symbols)
    (ranks,) = tree.rank(np.full(len(symbols), 3), positions + 1)
    assert list(ranks) == list(np.cumsum(symbols == 3))


@settings(deadline=None)
@given(token_sequences, st.lists(st.integers(1, 5), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(symbols, phrase):
    index = FmIndex(symbols, 6)
    size = np.array([len(phrase)])
    (first_row,), (count,) = index.search(np.array(phrase), size, size)
    expected = [
        pos
        for pos in range(len(symbols))
        if list(symbols[pos : pos + len(phrase)]) == phrase
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def test_benchmark_overlap_matches_reference_sql(spark, sample, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path,
        documents=enumerate(DOCUMENTS),
        benchmark=BENCHMARK_ITEMS + BENCHMARK_ITEMS,
    )
    for data_dir in (sample, edge_case_dir):
        assert_agrees_with_sql(
            benchmark_overlap(spark, data_dir), data_dir, BENCHMARK_OVERLAP_SQL
        )


def test_result_is_independent_of_shard_and_block_size(spark):
    docs_df = create_texts_df(spark, DOCUMENTS)
    benchmark_df = create_df(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    sharded_df = with_contamination(
        docs_df, benchmark_df, shard_bytes=300, block_bytes=100
    )
    assert collect_sorted_by_id(sharded_df) == collect_sorted_by_id(
        with_contamination(docs_df, benchmark_df)
    )


def test_drops_contaminated_documents_and_removes_matched_spans_from_the_rest(spark):
    prefix = "😀 " + prose("start", 200_000)
    suffix = prose("end", 5)
    rows = [
        (1, f"{prefix} ({' '.join(BENCHMARK_WORDS).title()}) {suffix}"),
        (2, " ".join(BENCHMARK_WORDS)),
    ]
    rows += [(None, suffix), (3, None), (3, None)]
    docs_df = create_df(spark, rows, TEXT_SCHEMA).withColumns(
        {"n_chars": lit(-1), "contamination": lit(7)}
    )
    benchmark_df = create_df(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    cleaned_text = f"{prefix} () {suffix}"
    expected = [
        (1, cleaned_text, len(cleaned_text), 7),
        *[(3, None, None, 7)] * 2,
        (None, suffix, len(suffix), 7),
    ]
    assert collect_sorted_rows(decontaminate(docs_df, benchmark_df)) == expected
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert decontaminate(docs_df.limit(0), benchmark_df).collect() == []
