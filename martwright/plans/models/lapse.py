"""Predict the probability that an active customer lapses (places no order in the next six months).

The model trains on point-in-time customer snapshots, by default six and twelve months before the
cutoff, each labelled with the subsequent outcome. No data after the cutoff leaks into the model.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from martwright.mart import Mart
from martwright.operators.gaps import order_days
from martwright.schema import CUSTOMER
from martwright.sources.scratch import materialize

ACTIVE_MONTHS = 12
HORIZON_MONTHS = 6
TRAINING_SNAPSHOTS = 2
LOOKBACK_DAYS = (91, 182, 365)
# Light regularization keeps the fit well defined under collinearity or perfect class separation.
L2_REG_PARAM = 1e-3


def predict_lapses(
    mart: Mart, cutoff: date, training_snapshots: int = TRAINING_SNAPSHOTS
) -> DataFrame:
    """Predict ``lapse_probability`` for each customer with an order in the year up to ``cutoff``.

    ``lapsed`` is the outcome observed after the cutoff, included for evaluation. The model trains
    on ``training_snapshots`` snapshots six months apart, with a labelled row per active customer.
    """
    snapshots = materialize(_build_snapshots(mart, cutoff, training_snapshots))
    snapshots = snapshots.withColumn("features", _build_features())
    train_df = snapshots.where(col("months_back") > 0)
    train_df = train_df.withColumn("label", col("lapsed").cast("double"))
    scoring_df = snapshots.where(col("months_back") == 0)

    train_count, lapse_count = train_df.agg(count("*"), count_if("lapsed")).first()
    if 0 < lapse_count < train_count:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=L2_REG_PARAM, tol=1e-4
        )
        predictions = estimator.fit(train_df).transform(scoring_df)
    else:
        # Fall back to the Laplace-smoothed base rate if the training set is empty or has one class.
        predictions = scoring_df.withColumn(
            "prediction", lit((lapse_count + 1) / (train_count + 2))
        )
    return predictions.select(
        "customer_id", col("prediction").alias("lapse_probability"), "lapsed"
    )


def _build_snapshots(mart: Mart, cutoff: date, training_snapshots: int) -> DataFrame:
    """Build point-in-time snapshots of active customers at each ``months_back`` from the cutoff."""
    months_back = [HORIZON_MONTHS * step for step in range(training_snapshots + 1)]
    order_date = col("order_date")
    horizon_start = col("start")
    age_days = when(order_date < horizon_start, datediff(horizon_start, order_date))
    in_horizon = (order_date >= horizon_start) & (
        order_date < add_months(horizon_start, HORIZON_MONTHS)
    )
    snapshots = (
        order_days(mart.order_detail)
        .withColumn("months_back", explode(lit(months_back)))
        .withColumn("start", add_months(date_add(lit(cutoff), 1), -col("months_back")))
        .groupBy("customer_id", "months_back", "start")
        .agg(
            F.min(age_days).alias("recency"),
            F.max(age_days).alias("tenure"),
            count(age_days).alias("order_days"),
            *(
                count_if(age_days <= days).alias(f"within_{days}")
                for days in LOOKBACK_DAYS
            ),
            (count_if(in_horizon) == 0).alias("lapsed"),
        )
        .where(
            date_sub(horizon_start, "recency")
            >= add_months(horizon_start, -ACTIVE_MONTHS)
        )
    )
    return mart.label(snapshots, CUSTOMER)


def _build_features() -> Column:
    """Build the feature vector: log counts and ages, and recency relative to the mean order gap."""
    mean_gap = (col("tenure") - col("recency") + LOOKBACK_DAYS[0]) / col("order_days")
    missed_orders = col("recency") / mean_gap
    count_columns = [
        "recency",
        "tenure",
        "order_days",
        *(f"within_{days}" for days in LOOKBACK_DAYS),
    ]
    log_features = map(log1p, [*count_columns, missed_orders])
    return array_to_vector(array(*log_features, col("recency") / LOOKBACK_DAYS[-1]))
