"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from martwright.mart import Mart
from martwright.plans.analytics.customers import compute_rfm_metrics
from martwright.sources.scratch import materialize

# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100
# A standard deviation below this is floating-point noise in a constant feature.
MIN_STDDEV = 1e-9


def segment_customers(
    mart: Mart, as_of: date, num_segments: int, seed: int
) -> DataFrame:
    """Return each buyer's RFM metrics up to ``as_of`` and their zero-based ``segment``.

    The metrics are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    rfm_df = materialize(
        compute_rfm_metrics(mart, as_of)
        .withColumn("total", col("amount").cast("double"))
        .drop("amount")
    )
    log_features = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "order_days", "total")
    ]
    feature_stats = rfm_df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, feature_stats)
        if stddev is not None and stddev > MIN_STDDEV
    ]
    if not scaled_features:
        # Nothing to cluster: the input is empty or every feature is constant.
        return rfm_df.withColumn("segment", lit(0).cast("long"))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS
    ).fit(features_df)
    segment = col("prediction").cast("long").alias("segment")
    return model.transform(features_df).select(*rfm_df.columns, segment)
