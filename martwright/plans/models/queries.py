"""Entry points for the models trained on the mart in a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.analytics.queries import DEFAULT_AS_OF
from martwright.plans.models import segments
from martwright.plans.models.categorization import predict_categories
from martwright.plans.models.demand import forecast_year, fit_price_sensitivity
from martwright.plans.models.lapse import TRAINING_SNAPSHOTS, predict_lapses
from martwright.plans.models.recommendations import recommend_products
from martwright.sources.dataset import read_mart

DEFAULT_CUTOFF = date(2024, 6, 30)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    count: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_mart(spark, data_dir), as_of, count, seed)


def customer_lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Predict which active customers will place no order in the six months after the cutoff."""
    return predict_lapses(read_mart(spark, data_dir), cutoff, training_snapshots)


def category_sales_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast a year of monthly sales per category from prior years."""
    return forecast_year(read_mart(spark, data_dir), year)


def category_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order line quantity per category."""
    return fit_price_sensitivity(read_mart(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, places: int = 10
) -> DataFrame:
    """Recommend products that each customer had not purchased as of the cutoff."""
    return recommend_products(read_mart(spark, data_dir), cutoff, places)


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from names and prices to impute missing ones and flag incorrect ones."""
    return predict_categories(read_mart(spark, data_dir))
