import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from martwright.llm.set_sketches import sketch_similarity, compute_sketches
from tests.llm.support import prose, words


def estimate_similarities(spark, pairs: list[tuple]) -> list[float]:
    left, right = (
        compute_sketches(pa.array(texts, pa.string())) for texts in zip(*pairs)
    )
    sketches_df = spark.createDataFrame(pa.table({"left": left, "right": right}))
    return [
        value
        for (value,) in sketches_df.select(
            sketch_similarity(col("left"), col("right"))
        ).collect()
    ]


@pytest.mark.parametrize("shingles", [20, 2000])
def test_estimates_approximate_jaccard_similarity(spark, shingles):
    for shift in (shingles // 10, shingles // 2, shingles):
        word_sequences = (words(seed, shingles + 4 + shift) for seed in range(40))
        estimates = estimate_similarities(
            spark,
            [(" ".join(seq[:-shift]), " ".join(seq[shift:])) for seq in word_sequences],
        )
        exact = (shingles - shift) / (shingles + shift)
        assert sum(estimates) / len(estimates) == pytest.approx(exact, abs=0.05)
        assert estimates == pytest.approx([exact] * len(estimates), abs=0.25)


def test_similarity_is_one_for_equal_sets_and_zero_for_empty_sets(spark):
    long_text = prose("long", 50_000)
    pairs = [
        (long_text, long_text.upper()),
        ("few words", "few\twords"),
        (None, ""),
        (" \n", long_text),
    ]
    assert estimate_similarities(spark, pairs) == [1, 1, 0, 0]
