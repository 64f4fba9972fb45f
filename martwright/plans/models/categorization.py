"""Predict each product's category from its name and price using naive Bayes.

The model consists only of counts. Subtracting a product's own contribution gives exactly the model
trained on all other products, so all leave-one-out predictions are computed in a single pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    size,
    struct,
    try_divide,
    when,
)

from martwright.mart import Mart
from martwright.operators.joins import join_lookup
from martwright.schema import CATEGORY
from martwright.sources.scratch import materialize

# Each category is smoothed toward the overall feature frequencies, weighted as this many products.
PRIOR_PRODUCTS = 10
# Prices are binned on a logarithmic scale, with this many bins per doubling.
PRICE_BINS_PER_DOUBLING = 1.5
# Every product has this feature, so its counts equal the category sizes.
BIAS_FEATURE = "*"


def predict_categories(mart: Mart) -> DataFrame:
    """Return each product's ``stored_category``, if any, and its leave-one-out prediction."""
    category_names = mart.product_category.select(CATEGORY.key, "product_category")
    products = materialize(
        join_lookup(mart.product, category_names, CATEGORY.key, "left")
        .repartition("product_id")
        .withColumns(
            {"stored_category": col("product_category"), "features": _build_features()}
        )
        .select("product_id", "stored_category", "features")
    )
    product_features = products.select(
        "product_id",
        "stored_category",
        size("features").alias("feature_count"),
        explode("features").alias("feature"),
    )
    is_labelled = col("stored_category").isNotNull()
    feature_counts = materialize(
        product_features.where(is_labelled)
        .groupBy("feature", col("stored_category").alias("category"))
        .count()
        .withColumn("overall", F.sum("count").over(Window.partitionBy("feature")))
    )

    own_contribution = is_labelled.cast("int")
    feature_prior = try_divide(
        col("overall") - own_contribution,
        products.where(is_labelled).count() - own_contribution,
    )
    leave_one_out_count = col("count") - col("category").eqNullSafe(
        col("stored_category")
    ).cast("int")
    category_size = F.max(when(col("feature") == BIAS_FEATURE, leave_one_out_count))
    # Log likelihood, omitting terms that are constant across categories. A feature with a zero
    # count in a category adds nothing to the sum, so it needs no row.
    score = (
        log(category_size)
        + F.sum(log1p(leave_one_out_count / (PRIOR_PRODUCTS * feature_prior)))
        - col("feature_count") * log(category_size + PRIOR_PRODUCTS)
    )
    predictions = (
        join_lookup(product_features, feature_counts, "feature")
        .where(leave_one_out_count > 0)
        .groupBy("product_id", "feature_count", "category")
        .agg(F.round(score, 9).alias("score"))
        .groupBy("product_id")
        .agg(F.max(struct("score", "category")).category.alias("predicted_category"))
    )
    return products.drop("features").join(predictions, "product_id", "left")


def _build_features() -> Column:
    name_tokens = regexp_extract_all(
        lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    price_bin = floor(log2("product_unit_price") * PRICE_BINS_PER_DOUBLING)
    price_feature = concat_ws(":", lit("$"), price_bin.cast("string"))
    return array_union(name_tokens, array(price_feature, lit(BIAS_FEATURE)))
