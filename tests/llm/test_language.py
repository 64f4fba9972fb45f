from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.context_tree import ContextTree, extract_byte_ngrams
from martwright.llm.language import fit_language_model, identify_language
from martwright.llm.queries import predicted_languages, read_corpus_table
from tests.llm.support import collect_sorted_by_id, prose, create_texts_df
from tests.support import create_df

LABELLED_TEXT_SCHEMA = "lang string, text string, share int, count int"


def build_context_tree(texts: list[bytes], order: int) -> ContextTree:
    return ContextTree(
        order, *np.unique(extract_byte_ngrams(texts, order)[0], return_counts=True)
    )


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    """Compute the code length in bits with a naive implementation of PPM method C with exclusions."""

    def get_contexts(data: bytes, pos: int) -> list[bytes]:
        history = (b"\xff" * order + data)[pos : pos + order]
        return [history[start:] for start in range(order + 1)]

    counts_by_context = defaultdict(Counter)
    for data in training_texts:
        for pos, byte in enumerate(data):
            for context in get_contexts(data, pos):
                counts_by_context[context][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context] for context in get_contexts(text, pos))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


small_alphabet_bytes = st.text("ab é\0", min_size=1, max_size=30).map(str.encode)


@settings(deadline=None)
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=4),
    small_alphabet_bytes,
    st.integers(0, 6),
)
def test_code_lengths_match_reference_implementation(training_texts, text, order):
    bits = (
        build_context_tree(training_texts, order)
        .code_lengths(extract_byte_ngrams([text + b"z"], order)[0])
        .sum()
    )
    assert bits == pytest.approx(
        reference_code_length(training_texts, text + b"z", order)
    )


@pytest.mark.parametrize("context", [b"the", b"xhe", b"zzz"])
def test_byte_probabilities_sum_to_one(context):
    tree = build_context_tree([b"the theme of the other hen"], 3)
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample):
    predictions_df = predicted_languages(spark, sample).join(
        read_corpus_table(spark, sample), "doc_id"
    )
    held_out = (
        predictions_df.where("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert (
        sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out) > 200
    )
    assert all(0 < row.score <= 1 for row in held_out)


def test_handles_edge_case_rows_ties_and_long_texts(spark):
    latin = prose("latin", 300)
    greek = "το νερό και η γη " * 40
    examples = [("la", latin), ("lb", latin), ("el", greek), ("el", greek)]
    examples += [(None, "unlabelled"), ("xx", None), ("yy", "")]
    model = fit_language_model(
        create_df(spark, [(*row, 0, 0) for row in examples], LABELLED_TEXT_SCHEMA)
    )
    assert list(model.trees) == ["el", "la", "lb"]
    texts = [None, "", "12 + ² …", "νερό", prose("new", 9), latin + greek * 500]
    predictions_df = create_texts_df(spark, texts).select(
        "doc_id", identify_language("text", model)
    )
    predictions = [row[1] for row in collect_sorted_by_id(predictions_df)]
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0, None)] * 3
    assert [row.lang for row in predictions[3:]] == ["el", "la", "el"]
    assert predictions[4].score == pytest.approx(0.5)


def test_fit_enforces_size_limits_and_accepts_empty_input(spark):
    docs_df = create_df(
        spark,
        [("la", prose(seed, 100), 0, 0) for seed in range(200)],
        LABELLED_TEXT_SCHEMA,
    )
    (tree,) = fit_language_model(docs_df, sample_bytes=20_000).trees.values()
    assert 10_000 < tree.levels[0].totals[0] < 30_000
    with pytest.raises(ValueError, match="max_grams"):
        fit_language_model(docs_df, max_grams=10)
    empty_model = fit_language_model(docs_df.limit(0))
    assert (
        docs_df.select(identify_language("text", empty_model).lang).first()[0] == "und"
    )
