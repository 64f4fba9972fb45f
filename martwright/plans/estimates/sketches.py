"""Approximate distinct counts, frequent items and quantiles using mergeable sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from martwright.functions.periods import month_index, month_start
from martwright.mart import Mart
from martwright.operators.gaps import order_days, with_gaps
from martwright.operators.lists import items
from martwright.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    CUSTOMER_FIELDS,
    LIST_FIELDS,
    PRODUCT,
)
from martwright.sources.export import Export

# Distinct-count sketches have 2**14 entries, for a standard error of 0.8%.
SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, a frequent item's count error is below 0.04% of the total count.
MAX_TRACKED_ITEMS = 10_000
# Report items from this fraction of the requested share, so estimation error cannot exclude them.
REPORTING_MARGIN = 0.9
GAP_PERCENTILES = (50, 90, 99)


def profile_export(export: Export) -> DataFrame:
    """Return the total, empty and approximate distinct value counts for each of the 11 fields.

    List items are counted individually. A theta sketch keeps the smallest hashes, so its estimate
    depends only on the set of values and is exact at low cardinality.
    """
    fields = [*map(array, CUSTOMER_FIELDS), *map(items, LIST_FIELDS)]
    values = (
        export.raw_records()
        .select(posexplode(array(*fields)).alias("index", "values"))
        .select((col("index") + 1).alias("field_no"), explode("values").alias("value"))
    )
    empty_count = count_if(col("value") == "")
    # The sketch ignores empty strings.
    estimate = theta_sketch_estimate(theta_sketch_agg("value", SKETCH_LG_K))
    field_stats = values.groupBy("field_no").agg(
        count("*").alias("value_count"),
        empty_count.alias("empty_count"),
        (estimate + least(empty_count, lit(1))).alias("distinct_estimate"),
    )
    field_numbers = export.lines.sparkSession.range(1, len(fields) + 1, numPartitions=1)
    return (
        field_numbers.toDF("field_no")
        .join(broadcast(field_stats), "field_no", "left")
        .fillna(0)
    )


def frequent_products(export: Export, min_share: float) -> DataFrame:
    """Return product names that account for at least ``min_share`` of all occurrences.

    Names slightly below the threshold may also be included.
    """
    share_threshold = min_share * REPORTING_MARGIN
    max_results = ceil(1 / share_threshold)
    max_tracked = max(MAX_TRACKED_ITEMS, 40 * max_results)
    top_k = call_function(
        "approx_top_k", col("name"), lit(max_results), lit(max_tracked)
    )
    return (
        export.raw_records()
        .select(explode(items("product_name")).alias("name"))
        .agg(top_k.alias("top"), count("*").alias("all_mentions"))
        .select(
            inline("top").alias("product_name", "mentions_estimate"), "all_mentions"
        )
        .where(col("mentions_estimate") >= col("all_mentions") * share_threshold)
    )


def build_monthly_buyer_sketches(mart: Mart) -> DataFrame:
    """Compute ``line_count`` and a HyperLogLog of ``buyers`` per category name and ``month``."""
    lines = mart.attach(mart.order_detail, PRODUCT, CATEGORY.key)
    sketches = lines.groupBy(CATEGORY.key, month_index()).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_id", SKETCH_LG_K).alias("buyers"),
    )
    return (
        mart.attach(sketches, CATEGORY, "product_category")
        .groupBy("product_category", month_start(col("month_index")).alias("month"))
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_union_agg("buyers").alias("buyers"),
        )
    )


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate buyers per category by month, year and ``all`` time."""
    month = col("month").cast("string")
    periods = array(month.substr(1, 7), month.substr(1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("product_category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def estimate_order_gap_quantiles(mart: Mart) -> DataFrame:
    """Estimate per-country percentiles of the days between a customer's consecutive order dates."""
    gaps = with_gaps(order_days(mart.order_detail)).where(col("gap").isNotNull())
    with_country = mart.attach(
        mart.label(gaps, CUSTOMER, "country_id"), COUNTRY, "country"
    )
    fractions = [percentile / 100 for percentile in GAP_PERCENTILES]
    quantiles = percentile_approx(col("gap").cast("long"), fractions, QUANTILE_ACCURACY)
    return with_country.groupBy("country").agg(
        count("*").alias("gap_count"),
        *(
            quantiles[index].alias(f"p{percentile}_days")
            for index, percentile in enumerate(GAP_PERCENTILES)
        ),
    )
