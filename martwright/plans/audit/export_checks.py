"""Data quality checks on an export and on the impact of loading it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    last_day,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from martwright.functions.text import full_name
from martwright.mart import Mart
from martwright.operators.frames import union_all
from martwright.operators.joins import join_lookup
from martwright.operators.lists import item_count, items
from martwright.operators.lookups import NAME_COLUMN, stored_name
from martwright.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    DIMENSIONS,
    LIST_FIELDS,
    PRODUCT,
    Table,
)
from martwright.sources.export import (
    Export,
    follows_header,
    is_blank,
    is_record,
    is_short,
    reconstruct_line_text,
)
from martwright.sources.scratch import materialize


def audit_files(export: Export) -> DataFrame:
    """Count blank and short lines, and extra-field, ragged and duplicate records, per file.

    A record is a duplicate if an earlier record in any file has the same text. Records are
    compared by SHA-256 hash to avoid shuffling the text.
    """
    list_sizes = when(is_record(), array(*map(item_count, LIST_FIELDS)))
    digest = when(is_record(), unhex(sha2(reconstruct_line_text(), 256)))
    checks = {
        "line_count": follows_header(),
        "blank_lines": is_blank(),
        "short_lines": is_short(),
        "record_count": is_record(),
        "extra_field_records": is_record() & col("extra_fields").isNotNull(),
        "ragged_records": array_min("sizes") < array_max("sizes"),
    }
    lines = materialize(
        export.lines.withColumn("sizes", list_sizes)
        .withColumns({**checks, "longest_list": array_max("sizes"), "digest": digest})
        .select("file_name", *checks, "longest_list", "digest")
    )
    unique_counts = (
        lines.where("record_count")
        .groupBy("digest")
        .agg(F.min("file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("originals"))
    )
    file_stats = lines.groupBy("file_name").agg(
        *(count_if(name).alias(name) for name in checks),
        coalesce(F.max("longest_list"), lit(0)).cast("long").alias("longest_list"),
    )
    duplicate_count = col("record_count") - coalesce("originals", lit(0))
    return file_stats.join(unique_counts, "file_name", "left").select(
        "file_name", *checks, duplicate_count.alias("repeated_records"), "longest_list"
    )


def find_unresolved_names(export: Export, mart: Mart) -> DataFrame:
    """Return exported names missing from the mart's dimensions, with occurrence counts."""

    def extract_names(table: Table) -> Column:
        field = NAME_COLUMN[table]
        names = items(field) if field in LIST_FIELDS else array(field)
        return struct(lit(table.name).alias("dimension"), names.alias("names"))

    stored_names = union_all(
        mart[table].select(
            lit(table.name).alias("dimension"), stored_name(table).alias("name")
        )
        for table in DIMENSIONS
    )
    # Pre-aggregate per file with a hash aggregate, since min() on a string requires a sort.
    return (
        export.records()
        .select("file_name", inline(array(*map(extract_names, DIMENSIONS))))
        .select("file_name", "dimension", explode("names").alias("name"))
        .groupBy("dimension", "name", "file_name")
        .count()
        .groupBy("dimension", "name")
        .agg(
            F.sum("count").alias("mentions"),
            F.min("file_name").alias("first_file_name"),
        )
        .join(stored_names.distinct(), ["dimension", "name"], "left_anti")
    )


def find_natural_key_conflicts(export: Export) -> DataFrame:
    """Return names that occur with conflicting attribute values.

    A load resolves each name to the variant that sorts last. ``overridden`` counts the
    occurrences of all other variants.
    """
    listings = export.listings().where(col("product_unit_price").isNotNull())
    return union_all(
        [
            _find_dimension_conflicts(COUNTRY, export.records(), "region"),
            _find_dimension_conflicts(
                CUSTOMER, export.records(), "address", "city", "country"
            ),
            _find_dimension_conflicts(
                CATEGORY, export.category_pairs(), "product_category_description"
            ),
            _find_dimension_conflicts(
                PRODUCT, listings, "product_unit_price", "product_category"
            ),
        ]
    )


def _find_dimension_conflicts(
    table: Table, records: DataFrame, *attributes: str
) -> DataFrame:
    retained_count = max_by("count", struct(*attributes))
    return (
        records.groupBy(col(NAME_COLUMN[table]).alias("name"), *attributes)
        .count()
        .groupBy(lit(table.name).alias("dimension"), "name")
        .agg(
            count("*").alias("variants"),
            F.sum("count").alias("mentions"),
            (F.sum("count") - retained_count).alias("overridden"),
        )
        .where(col("variants") > 1)
    )


def compute_price_override_impact(export: Export) -> DataFrame:
    """Compute each product's revenue overstatement when all its sales use its highest price."""
    price = col("product_unit_price")
    applied_price = col("applied_price")
    quantity_sold = when(col("order_date").isNotNull(), col("quantity_ordered"))
    categories = materialize(
        export.category_pairs().select("product_category").distinct()
    )
    listing_totals = (
        export.listings(optional=["quantity_ordered", "order_date"])
        .where(price.isNotNull())
        .groupBy("product_name", "product_unit_price", "product_category")
        .agg(
            count(quantity_sold).alias("purchases"),
            F.sum(quantity_sold).alias("quantity"),
        )
    )
    price_totals = (
        join_lookup(
            listing_totals,
            categories.withColumn("loads", lit(True)),
            "product_category",
            "left",
        )
        .groupBy("product_name", "product_unit_price")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("quantity").alias("quantity"),
            when(F.max("loads"), price).alias("loaded_price"),
        )
    )
    return (
        price_totals.groupBy("product_name")
        .agg(
            F.max("loaded_price").alias("applied_price"),
            F.sum("purchases").alias("purchases"),
            (F.sum("purchases") - max_by("purchases", "loaded_price")).alias(
                "repriced"
            ),
            F.sum("quantity").alias("quantity"),
            F.sum(col("quantity") * price).alias("listed"),
        )
        .where(col("repriced") > 0)
        .select(
            "product_name",
            applied_price,
            "purchases",
            "repriced",
            col("listed").cast("double").alias("listed_total"),
            (col("quantity") * applied_price - col("listed"))
            .cast("double")
            .alias("overstatement"),
        )
    )


def reconcile_month(export: Export, mart: Mart, year: int, month: int) -> DataFrame:
    """Return the month's purchases whose row counts differ between the export and the mart."""
    first_day = lit(date(year, month, 1))
    in_month = col("order_date").between(first_day, last_day(first_day))
    # Pre-filter on the raw text to avoid exploding records with no date in this month.
    month_export = Export(
        export.lines.where(col("order_date").contains(f"{year:04d}{month:02d}"))
    )
    exported = month_export.purchases().where(
        in_month & col("quantity_ordered").isNotNull()
    )
    mart = mart.where(in_month)
    stored = mart.attach(mart.order_detail, CUSTOMER, full_name().alias("name"))
    stored = mart.attach(stored, PRODUCT, "product_name")
    purchase_key = ["name", "product_name", "order_date", "quantity_ordered"]
    return (
        exported.select(*purchase_key, lit(True).alias("exported"))
        .unionByName(stored.select(*purchase_key, lit(False).alias("exported")))
        .groupBy(*purchase_key)
        .agg(
            count_if("exported").alias("export_count"),
            count_if(~col("exported")).alias("mart_count"),
        )
        .where(col("export_count") != col("mart_count"))
        .withColumnRenamed("name", "customer_name")
    )
