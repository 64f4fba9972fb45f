"""Train a text quality classifier on labelled documents and use it to score whole corpora.

The classifier is the convolutional network in ``byte_network``. It is fitted on a bounded sample
and has a few thousand weights. Scoring reads every byte of every text and needs no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from martwright.llm.batches import make_text_udf, to_utf8_bytes
from martwright.llm.byte_network import (
    CHUNK_BYTES,
    Weights,
    split_into_chunks,
    predict_probabilities,
    train,
)
from martwright.llm.documents import bounded_sample

MIN_QUALITY_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    chunks_per_document: int = 24,
    steps: int = 400,
    seed: int = 0,
) -> Weights:
    """Train the classifier on up to ``max_documents`` documents with a ``quality`` in ``labels``.

    Each document contributes up to ``chunks_per_document`` evenly spaced chunks, so the sample is
    at most 25 MB by default. Null ids and labels other than 0 and 1 are ignored. Conflicting labels
    resolve to the lower one, and only one text is used per id. Unless both classes are present, the
    model predicts a constant score, which is 0.5 if there are no labels at all.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        def subsample(chunks: np.ndarray) -> bytes:
            count = min(len(chunks), chunks_per_document)
            return chunks[np.linspace(0, len(chunks) - 1, count).astype(int)].tobytes()

        return pa.array(
            [subsample(split_into_chunks(text)) for text in to_utf8_bytes(texts)],
            pa.binary(),
        )

    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = (
        docs.select("doc_id", "text")
        .join(
            broadcast(bounded_sample(valid_labels, "doc_id", max_documents)), "doc_id"
        )
        .withColumn("chunks", make_text_udf(sample_chunks, "binary")("text"))
        .groupBy("doc_id", "quality")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    examples = [
        np.frombuffer(chunk_bytes, np.uint8).reshape(-1, CHUNK_BYTES)
        for chunk_bytes in sample["chunks"].to_pylist()
    ]
    return train(examples, sample["quality"].to_numpy(), steps, seed)


def quality_score(text: Column | str, model: Weights) -> Column:
    """Return the predicted probability of label 1 for the whole text. Null is treated as empty."""
    return make_text_udf(
        lambda texts: pa.array(predict_probabilities(model, to_utf8_bytes(texts))),
        "double",
    )(text)


def drop_low_quality(
    docs: DataFrame, model: Weights, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, unchanged and with any duplicates."""
    return docs.where(quality_score("text", model) >= min_score)
