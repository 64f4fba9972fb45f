"""Denormalize the six mart tables into wide export lines, reversing the load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
)

from martwright.functions.text import full_name
from martwright.mart import Mart
from martwright.operators.frames import estimate_sort_partitions
from martwright.operators.joins import (
    broadcastable_fraction,
    fits_broadcast,
    join_by_shuffle,
    join_lookup,
    cache_key_counts,
)
from martwright.operators.ordering import with_row_numbers
from martwright.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER_FIELDS,
    FIELD_SEPARATOR,
    ITEM_SEPARATOR,
    LIST_FIELDS,
    REGION,
)
from martwright.sources.scratch import keeps_only_result, materialize

PURCHASES_PER_LINE = 1000
CHUNK_KEY = ["customer_id", "chunk_no"]


@keeps_only_result
def denormalize(mart: Mart, purchases_per_line: int = PURCHASES_PER_LINE) -> DataFrame:
    """Chunk each customer's order lines in id order and serialize each chunk as ``line_text``.

    The chunk size limits how much data is collected per row. Lines with an orphaned foreign key at
    any level are dropped. The format has no quoting, so separators within a value become spaces.
    """
    customer_counts, product_counts = _count_lines(mart.order_detail)
    cache_key_counts(
        mart.order_detail, ["product_id"], product_counts, counted_in="sales"
    )
    num_partitions = estimate_sort_partitions(product_counts, counted_in="sales")
    products = materialize(_get_product_fields(mart, product_counts))
    max_chunks = ceil(col("sales") / purchases_per_line).alias("most_chunks")
    multi_chunk_customers = materialize(
        customer_counts.select("customer_id", max_chunks).where(col("most_chunks") > 1)
    )
    chunk_no = explode(sequence(lit(1), coalesce("most_chunks", lit(1))))
    customers = join_lookup(
        _get_customer_fields(mart), multi_chunk_customers, "customer_id", "left"
    )

    lines = _assign_chunks(
        mart.order_detail, multi_chunk_customers, products, purchases_per_line
    )
    categories = mart.product_category.select(
        CATEGORY.key, *map(_sanitize_field, CATEGORY.values)
    )
    *list_columns, dates = (
        array_join(col("items")[field].cast("array<string>"), ITEM_SEPARATOR)
        for field in LIST_FIELDS
    )
    line_text = concat_ws(
        FIELD_SEPARATOR, *CUSTOMER_FIELDS, *list_columns, replace(dates, lit("-"))
    )
    export_lines = (
        join_lookup(
            _repartition_and_join_products(
                lines, products, mart.order_detail, num_partitions
            ),
            categories,
            CATEGORY.key,
        )
        .groupBy(*CHUNK_KEY)
        .agg(sort_array(collect_list(struct("order_id", *LIST_FIELDS))).alias("items"))
        .join(customers.withColumn("chunk_no", chunk_no), CHUNK_KEY)
        .select(
            *CHUNK_KEY,
            size("items").cast("long").alias("purchases"),
            line_text.alias("line_text"),
        )
    )
    return materialize(export_lines, compression="zstd")


def _count_lines(lines: DataFrame) -> list[DataFrame]:
    """Count lines per customer and per product, as ``sales``, in a single pass."""
    keys = ("customer_id", "product_id")
    grouped = lines.groupingSets([[key] for key in keys], *keys)
    counts = materialize(grouped.agg(count("*").alias("sales")))
    return [counts.where(col(key).isNotNull()).select(key, "sales") for key in keys]


def _assign_chunks(
    lines: DataFrame,
    multi_chunk_customers: DataFrame,
    products: DataFrame,
    chunk_size: int,
) -> DataFrame:
    """Add ``chunk_no``, computing row numbers only for customers who may need several chunks."""
    single_chunk_lines, multi_chunk_lines = (
        join_lookup(lines, multi_chunk_customers, "customer_id", how)
        for how in ("left_anti", "left_semi")
    )
    product_ids = products.select("product_id")
    matched_lines = join_lookup(
        multi_chunk_lines, product_ids, "product_id", probe=lines
    )
    if fits_broadcast(product_ids):
        # Row numbering takes two passes. Without an upstream shuffle, each would scan all lines.
        matched_lines = materialize(matched_lines)
    numbered = with_row_numbers(
        matched_lines, "chunk_no", ["customer_id"], ["order_id"]
    )
    return single_chunk_lines.withColumn("chunk_no", lit(1)).unionByName(
        numbered.withColumn("chunk_no", expr(f"(chunk_no - 1) div {chunk_size} + 1"))
    )


def _repartition_and_join_products(
    lines: DataFrame, products: DataFrame, probe: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition the lines by chunk and join their product fields.

    Hot (best-selling) products are broadcast, so their lines are shuffled only once and without
    text columns. The remaining lines go through a shuffle join first, and Spark skips their scan
    if all products are broadcast. ``probe`` is the source table of ``lines``.
    """
    is_hot = _is_hot_product(products)
    hot_products = products.where(is_hot)
    cold_products = products.where(~is_hot)
    hot_ids = broadcast(hot_products.select("product_id"))
    hot_lines, cold_lines = (
        lines.join(hot_ids, "product_id", how) for how in ("left_semi", "left_anti")
    )
    cold_joined = join_by_shuffle(
        cold_lines,
        cold_products.drop("sales"),
        "product_id",
        probe=probe,
        tasks=num_partitions,
    )
    hot_lookup = broadcast(
        hot_products.select("product_id", col("product").alias("best_seller"))
    )
    return (
        hot_lines.unionByName(cold_joined.drop("product_id"), allowMissingColumns=True)
        .repartition(num_partitions, *CHUNK_KEY)
        .join(hot_lookup, "product_id", "left")
        .withColumn("product", coalesce("product", "best_seller"))
        .select(*CHUNK_KEY, "order_id", "order_date", "quantity_ordered", "product.*")
    )


def _is_hot_product(products: DataFrame) -> Column:
    """Return true for the top products by ``sales``, roughly as many as fit in a broadcast."""
    fraction = broadcastable_fraction(products)
    if fraction in (0, 1):
        return lit(fraction == 1)
    quantiles = products.approxQuantile(
        "sales", [1 - fraction], relativeError=fraction / 100
    )
    return col("sales") > max(quantiles, default=0)


def _get_customer_fields(mart: Mart) -> DataFrame:
    customers = mart.attach(mart.customer, COUNTRY, "country", "region_id")
    customers = mart.attach(customers, REGION, "region").withColumn("name", full_name())
    return customers.select("customer_id", *map(_sanitize_field, CUSTOMER_FIELDS))


def _get_product_fields(mart: Mart, product_counts: DataFrame) -> DataFrame:
    """Return each sold ``product`` whose category exists, with its line count as ``sales``."""
    product = struct(
        CATEGORY.key, *map(_sanitize_field, ("product_name", "product_unit_price"))
    )
    categorized_products = mart.attach(mart.product, CATEGORY).select(
        "product_id", product.alias("product")
    )
    return categorized_products.join(product_counts, "product_id")


def _sanitize_field(field: str) -> Column:
    separators = (
        FIELD_SEPARATOR + "\r\n" + (ITEM_SEPARATOR if field in LIST_FIELDS else "")
    )
    return regexp_replace(col(field).cast("string"), f"[{separators}]", " ").alias(
        field
    )
