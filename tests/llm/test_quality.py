import numpy as np
import pytest

from martwright.llm import byte_network as network
from martwright.llm.quality import drop_low_quality, fit_quality_model, quality_score
from martwright.llm.queries import quality_scores, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_texts_df,
    words,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: object, count: int) -> str:
    """Generate synthetic spam text with `count` words."""
    return " ".join(f"{word.upper()}!!" for word in words(seed, count))


@pytest.mark.parametrize("length", [0, 5, 127, 128, 129, 248, 249, 1000])
def test_every_filter_window_is_contained_in_a_chunk(length):
    text = bytes(np.random.default_rng(length).integers(0, 200, length).tolist())
    chunks = [chunk.tobytes() for chunk in network.split_into_chunks(text)]
    windows = [text[start : start + network.FILTER_WIDTH] for start in range(length)]
    assert chunks and all(
        any(window in chunk for chunk in chunks) for window in windows
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = network.Weights(
        *(param.astype(float) for param in network.initialize_weights(rng))
    )
    texts = rng.integers(0, 200, (4, 1, network.CHUNK_BYTES), np.uint8)
    labels = np.arange(4) % 2

    def compute_loss(params: network.Weights) -> float:
        probabilities = network.predict_probabilities(
            params, [text.tobytes() for text in texts]
        )
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    for name, gradient in (
        network.compute_gradients(weights, texts, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = weights._replace(**{name: getattr(weights, name) + delta})
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_held_out_predictions_match_labels(spark, sample):
    labels_df = read_corpus_table(spark, sample, "labels")
    rows = quality_scores(spark, sample).join(labels_df, "doc_id", "left").collect()
    assert len(rows) == read_corpus_table(spark, sample).count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert held_out.count(label) >= 0.9 * len(held_out) > 0


def test_ignores_invalid_and_duplicate_training_rows_and_scores_long_texts_in_full(
    spark,
):
    examples = [(prose if doc_id % 2 else junk)(doc_id, 60) for doc_id in range(40)]
    mixed_texts = [
        prose("a", 200) + junk("b", 50_000),
        junk("c", 200) + prose("d", 50_000),
    ]
    docs_df = create_texts_df(spark, [*examples, *mixed_texts, *EDGE_CASE_TEXTS])
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    noisy_labels = [(None, 1), (40, None), (41, 7), (0, 1), (1, 1), (999, 0)]
    model = fit_quality_model(docs_df, create_df(spark, labels, LABEL_SCHEMA), steps=60)
    noisy_df = docs_df.union(docs_df).withColumns(
        {"quality": docs_df.doc_id, "chunks": docs_df.doc_id}
    )
    refit_model = fit_quality_model(
        noisy_df, create_df(spark, labels + noisy_labels, LABEL_SCHEMA), steps=60
    )
    assert all(map(np.array_equal, model, refit_model))

    scores = [
        row[1]
        for row in collect_sorted_by_id(
            docs_df.select("doc_id", quality_score("text", model))
        )
    ]
    assert scores[40] < 0.3 < scores[41] and scores[42] == pytest.approx(scores[43])
    filtered_df = drop_low_quality(noisy_df, model)
    assert filtered_df.columns == noisy_df.columns
    assert filtered_df.count() == 2 * sum(score >= 0.3 for score in scores)


def test_score_is_constant_when_a_class_is_missing(spark):
    docs_df = create_texts_df(spark, ["one", junk(0, 50), None])
    for train_df, labels, expected_score in (
        (docs_df.limit(0), [], 0.5),
        (docs_df, [(0, 1), (1, 1)], 0.75),
    ):
        model = fit_quality_model(train_df, create_df(spark, labels, LABEL_SCHEMA))
        assert network.predict_probabilities(model, [b"", b"two"]) == pytest.approx(
            [expected_score] * 2
        )
