"""Product recommendations based on each customer's category affinity.

The model assumes that a customer chooses a category based on their purchase history, then a product
within it based on overall popularity. A customer's best unpurchased products are therefore at the
top of either the global popularity ranking or that of a category they buy from. Reading only the
top of those rankings gives exact results without scoring every customer against every product.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from martwright.mart import Mart
from martwright.operators.frames import estimate_sort_partitions
from martwright.operators.joins import join_lookup
from martwright.operators.ordering import with_row_numbers
from martwright.schema import CATEGORY, CUSTOMER, PRODUCT
from martwright.sources.scratch import materialize

# Weight of the global popularity prior, as a pseudo-count of purchased products per customer.
PRIOR_PRODUCTS = 5
# Rankings are stored and read in pages of this size, which bounds row size for long rankings.
PAGE = 1024
# Identifies a popularity ranking: either a single category's or the global one.
RANKING_KEY = ["whole_range", "chart_category"]


def recommend_products(mart: Mart, history_end: date, top_n: int) -> DataFrame:
    """Return the ``top_n`` best unpurchased products for each buyer as of ``history_end``."""
    is_purchase = (col("quantity_ordered") > 0) & (col("order_date") <= history_end)
    purchases = (
        mart.order_detail.where(is_purchase)
        .select("customer_id", "product_id")
        .distinct()
    )
    history = materialize(
        mart.attach(mart.attach(purchases, PRODUCT, CATEGORY.key), CUSTOMER)
    )

    popularity = history.groupBy("product_id", CATEGORY.key).agg(
        count("*").alias("buyers")
    )
    rankings = materialize(
        with_row_numbers(
            _explode_rankings(popularity),
            "spot",
            RANKING_KEY,
            [desc("buyers"), "product_id"],
        )
    )
    score = col("affinity") * col("buyers")
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        _generate_candidates(
            _compute_ranking_affinities(history, rankings, top_n), rankings
        )
        .where(score >= col("least_score"))
        .select("customer_id", "product_id", score.alias("score"))
        .repartition(estimate_sort_partitions(history), "customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["customer_id", "product_id"], "left_anti")
        .withColumn("place", row_number().over(score_window))
        .where(col("place") <= top_n)
        .select("customer_id", col("place").cast("long"), "product_id")
    )


def _compute_ranking_affinities(
    history: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Compute the ``affinity`` and search ``depth`` for each customer and ranking.

    A product's score is its buyer count multiplied by the affinity. The first ``depth`` entries of
    a ranking are guaranteed to include enough unpurchased products, so the score at that depth is
    a lower bound (``least_score``) on the score of any recommendation.
    """
    ranking_totals = rankings.groupBy(*RANKING_KEY).agg(
        F.sum("buyers").alias("chart_buyers")
    )
    purchase_counts = (
        _explode_rankings(history)
        .groupBy("customer_id", *RANKING_KEY)
        .agg(count("*").alias("owned"))
    )
    category_affinity = when(col("whole_range"), 0).otherwise(
        col("owned") / col("chart_buyers")
    )
    affinity = category_affinity + PRIOR_PRODUCTS / max(history.count(), 1)
    affinities = join_lookup(
        materialize(purchase_counts), ranking_totals, RANKING_KEY
    ).select(
        "customer_id",
        *RANKING_KEY,
        affinity.alias("affinity"),
        (col("owned") + top_n).alias("depth")
    )
    buyers_at_depth = rankings.select(
        *RANKING_KEY, col("spot").alias("depth"), "buyers"
    )
    score_threshold = F.max(col("affinity") * zeroifnull("buyers"))
    return (
        join_lookup(affinities, buyers_at_depth, [*RANKING_KEY, "depth"], "left")
        .withColumn(
            "least_score", score_threshold.over(Window.partitionBy("customer_id"))
        )
        .drop("buyers")
    )


def _explode_rankings(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its category ranking and once for the global ranking."""
    return df.withColumn("whole_range", explode(lit([False, True]))).withColumn(
        "chart_category", when(col("whole_range"), 0).otherwise(col(CATEGORY.key))
    )


def _generate_candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the top ``depth`` products of each customer's rankings, with their ``buyers`` counts.

    Customers are joined to whole pages that are exploded afterwards, so the join shuffles few rows.
    """
    entry = struct("spot", "product_id", "buyers")
    pages = rankings.groupBy(
        *RANKING_KEY, (floor((col("spot") - 1) / PAGE) * PAGE).alias("above")
    ).agg(sort_array(collect_list(entry)).alias("entries"))
    page_offset = explode(sequence(lit(0), col("depth") - 1, lit(PAGE)))
    slice_length = least(col("depth") - col("above"), lit(PAGE)).cast("int")
    customer_pages = materialize(affinities.withColumn("above", page_offset))
    return join_lookup(
        customer_pages, materialize(pages), [*RANKING_KEY, "above"]
    ).select(
        "customer_id",
        "affinity",
        "least_score",
        inline(F.slice("entries", 1, slice_length)),
    )
