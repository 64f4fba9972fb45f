import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martwright.llm import jaccard, set_blocks, set_tiles
from martwright.llm.definitions import NEAR_DUPLICATE_CLASSES_SQL
from martwright.llm.queries import near_duplicate_classes
from martwright.llm.set_trie import join_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_agrees_with_sql,
    prose,
    create_texts_df,
    words,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows


def make_similarity_corpus() -> list[str | None]:
    """Build a corpus for the similarity join tests.

    It contains a large near-duplicate cluster, a long chain of overlapping texts,
    shared boilerplate, exact duplicates and pairs near the similarity threshold.
    """
    rng = Random(0)
    base_words = words("crowd", 90)
    chain_words = words("chain", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few WORDS",
        "few\twords",
        "few words more",
        "É",
        "é",
    ]
    for i in range(120):
        edited_words = list(base_words)
        for pos in rng.sample(range(len(base_words)), rng.randint(1, 3)):
            edited_words[pos] = f"edit{i % 40}"
        texts.append(" ".join(edited_words))
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 300, 6)]
    texts += [f"{prose('footer', 40)} {prose(size, size)}" for size in range(1, 40)]
    texts += [" ".join(base_words)] * 30
    for size in (4, 32, 36, 260):
        min_overlap = size * 3 // 4
        texts += [
            prose(("edge", size), 4 + n_shingles)
            for n_shingles in (size, min_overlap, min_overlap - 1)
        ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.sampled_from([Fraction(1, 5), Fraction(3, 4), Fraction(1)]),
    st.sampled_from([1, 40]),
)
def test_trie_join_matches_brute_force(sets, threshold, scale):
    sets = [
        {item * scale + offset for item in items for offset in range(scale)}
        for items in sets
    ]
    set_ids = np.arange(len(sets))
    matches = join_sets(
        [np.array(sorted(items)) for items in sets], set_ids, set_ids, threshold
    )
    actual = [
        (match_id, probe_id, n)
        for probe_id, match_ids, overlaps in matches
        for match_id, n in zip(match_ids, overlaps)
    ]
    assert sorted(actual) == [
        (left_id, right_id, len(a & b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]


def test_near_duplicate_classes_match_reference_sql(spark, sample):
    result_df = near_duplicate_classes(spark, sample)
    assert_agrees_with_sql(result_df, sample, NEAR_DUPLICATE_CLASSES_SQL)


@pytest.mark.parametrize("listed_shingles", [0, 10_000])
def test_no_edges_are_lost_or_duplicated_across_tiles(
    spark, as_if_large, tmp_path, monkeypatch, listed_shingles
):
    monkeypatch.setattr(set_tiles, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(set_blocks, "MAX_COMMON_SHINGLES", listed_shingles)
    monkeypatch.setattr(set_blocks, "SLICE_BYTES", 8000)
    data_dir = write_corpus(
        tmp_path, documents=enumerate(make_similarity_corpus(), start=-50)
    )
    result_df = near_duplicate_classes(spark, data_dir)
    assert_agrees_with_sql(result_df, data_dir, NEAR_DUPLICATE_CLASSES_SQL)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(set_tiles, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(jaccard, "join_sets", None)
    base = prose("base", 100)
    classes_df = jaccard.similarity_classes(
        create_texts_df(spark, (f"{base} {n}" for n in range(900)))
    )
    assert collect_sorted_rows(
        classes_df.groupBy("component_id", "n_links").count()
    ) == [(0, 899, 900)]


def test_pairs_match_brute_force_with_custom_threshold_and_shingle_size(spark):
    texts = make_similarity_corpus()
    first_id_by_shingles = {}
    for doc_id, text in enumerate(texts):
        tokens = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(tokens) - 2, bool(tokens)))
        first_id_by_shingles.setdefault(
            frozenset(tuple(tokens[pos : pos + 3]) for pos in starts), doc_id
        )
    expected = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (a, left_id), (b, right_id) in combinations(first_id_by_shingles.items(), 2)
        if 10 * len(a & b) >= 6 * len(a | b)
    ]
    assert (
        collect_sorted_rows(
            jaccard.similar_pairs(create_texts_df(spark, texts), 0.6, 3)
        )
        == expected
    )


def test_deduplication_handles_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (prose(seed, 100) for seed in range(3))
    long_text = prose("long", 100_000)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (None, text_a),
        (None, text_a),
    ]
    rows += [(3, text_b), (5, text_b), (5, text_c), (4, text_c), (6, None), (7, None)]
    rows += [
        (8, long_text),
        (9, long_text + " more"),
        (10, long_text[: len(long_text) // 2]),
    ]
    docs_df = create_df(spark, rows, TEXT_SCHEMA).select(
        lit(0).alias("count"), "text", "doc_id"
    )
    deduplicated_df = jaccard.drop_near_duplicates(
        docs_df.withColumn("component_id", lit("mine"))
    )
    assert deduplicated_df.columns == ["count", "text", "doc_id", "component_id"]
    expected_ids = [1, 3, 6, 7, 8, 10, None, None]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "component_id")) == [
        (doc_id, "mine") for doc_id in expected_ids
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.similarity_classes(create_texts_df(spark, []), 0)
