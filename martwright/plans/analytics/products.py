"""Product analytics: market basket analysis, return rates and customer coverage."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    size,
    struct,
)

from martwright.functions.money import safe_ratio
from martwright.mart import Mart
from martwright.operators.frames import literal_table
from martwright.operators.itemsets import Baskets
from martwright.operators.joins import join_lookup
from martwright.schema import CUSTOMER, PRODUCT
from martwright.sources.scratch import materialize, scratch_scope


def find_frequent_pairs(
    lines_df: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find frequent product pairs. ``lift`` is the observed count over that expected by chance."""
    baskets = Baskets.of(lines_df, min_baskets, min_support)
    products_df = baskets.frequent_products.select(
        "item", struct("product_id", "baskets")
    )
    lower = least("one", "other")
    higher = greatest("one", "other")
    lift_denominator = lower.baskets.cast("double") * higher.baskets
    return (
        baskets.frequent_pairs()
        .join(products_df.toDF("item", "one"), "item")
        .join(products_df.toDF("other_item", "other"), "other_item")
        .select(
            lower.product_id.alias("product_id"),
            higher.product_id.alias("other_product_id"),
            col("baskets").alias("pair_baskets"),
            lower.baskets.alias("product_baskets"),
            higher.baskets.alias("other_baskets"),
            (col("baskets").cast("double") * baskets.total / lift_denominator).alias(
                "lift"
            ),
        )
    )


def find_frequent_itemsets(
    lines_df: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find frequent sets of three or more products. ``support`` is their share of all baskets."""
    baskets = Baskets.of(lines_df, min_baskets, min_support)
    return baskets.frequent_sets().select(
        "product_ids",
        size("product_ids").cast("long").alias("set_size"),
        "baskets",
        (col("baskets") / baskets.total).alias("support"),
    )


def compute_return_rates(mart: Mart) -> DataFrame:
    """Compute units sold and returned, return rate and refunds per product with negative lines."""
    quantity = col("quantity_ordered")
    zero = lit(0)
    units_sold = col("units_sold")
    units_returned = col("units_returned")
    units_df = mart.order_detail.groupBy("product_id").agg(
        F.sum(greatest(quantity, zero)).alias("units_sold"),
        F.sum(greatest(-quantity, zero)).alias("units_returned"),
    )
    return mart.label(
        units_df.where(units_returned > 0), PRODUCT, *PRODUCT.values
    ).select(
        "product_id",
        "product_name",
        units_sold,
        units_returned,
        safe_ratio(units_returned, units_sold).alias("return_rate"),
        (units_returned * col("product_unit_price")).cast("double").alias("refunded"),
    )


def select_max_coverage_products(mart: Mart, max_products: int) -> DataFrame:
    """Greedily select up to ``max_products`` products, each adding the most uncovered customers.

    Ties go to the lower id. Each selected product's buyers are removed from the working table, so
    it shrinks fastest in the early iterations, when it is largest.
    """
    spark = mart.order_detail.sparkSession
    purchases_df = mart.order_detail.where(col("quantity_ordered") > 0)
    customer_products_df = purchases_df.select("customer_id", "product_id").distinct()
    selections, covered_count = [], 0
    with scratch_scope():
        uncovered_df = mart.attach(mart.attach(customer_products_df, CUSTOMER), PRODUCT)
        for pick_no in range(1, max_products + 1):
            uncovered_df = materialize(uncovered_df)
            gains_df = uncovered_df.groupBy("product_id").agg(
                count("*").alias("new_customers")
            )
            best_product = gains_df.orderBy(desc("new_customers"), "product_id").first()
            if best_product is None:
                break
            covered_count += best_product.new_customers
            selections.append(
                {
                    **best_product.asDict(),
                    "pick_no": pick_no,
                    "reached_customers": covered_count,
                }
            )
            buyers_df = uncovered_df.where(
                col("product_id") == best_product.product_id
            ).select("customer_id")
            uncovered_df = join_lookup(
                uncovered_df, buyers_df, "customer_id", "left_anti"
            )
    selections_df = literal_table(
        spark,
        selections,
        "pick_no long, product_id long, new_customers long, reached_customers long",
    )
    return mart.product.join(broadcast(selections_df), "product_id").select(
        "pick_no", "product_id", "product_name", "new_customers", "reached_customers"
    )
