"""Build registrations and their candidate links for record linkage.

A *registration* is one name spelling, normalized for case and whitespace, at one address.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    max_by,
    min_by,
    sqrt,
    struct,
    unix_date,
    when,
)

from martwright.functions.text import clean_name, full_name
from martwright.mart import Mart
from martwright.operators.edit_distance import similar_texts
from martwright.operators.frames import union_all
from martwright.operators.joins import join_lookup
from martwright.operators.lookups import get_max_id, build_name_lookup
from martwright.operators.ordering import with_dense_ids
from martwright.schema import CATEGORY, CUSTOMER, PRODUCT
from martwright.sources.export import Export
from martwright.sources.scratch import materialize

CITY_KEY = ["country", "city"]
RESIDENT_KEY = ["spelling", *CITY_KEY]
REGISTRATION_KEY = [*RESIDENT_KEY, "address"]


def build_customer_profiles(export: Export, mart: Mart) -> DataFrame:
    """Union stored and distinct exported customers, adding the normalized name as ``spelling``."""
    columns = ["name", "address", "city", "country"]
    countries = mart.country.select("country_id", "country")
    stored = (
        join_lookup(mart.customer, countries, "country_id", "left")
        .withColumn("name", full_name())
        .select(lit("stored").alias("source"), "customer_id", *columns)
        .fillna("", ["country"])
    )
    exported = (
        export.records().select(lit("exported").alias("source"), *columns).distinct()
    )
    profiles = stored.unionByName(exported, allowMissingColumns=True)
    return profiles.withColumn("spelling", lower(clean_name()))


def build_registrations(profiles: DataFrame, export: Export, mart: Mart) -> DataFrame:
    """Return each registration's ``id``, ``favourite`` category, ``early_day`` and ``last_day``.

    ``early_day`` is one standard deviation before the mean order day. Unlike the minimum order
    day, it is robust to a few late-reported purchases.
    """
    distinct_keys = materialize(
        profiles.groupBy(*REGISTRATION_KEY).agg(F.min("customer_id").alias("id"))
    )
    new_keys = distinct_keys.where(col("id").isNull()).drop("id")
    ids = distinct_keys.where(col("id").isNotNull()).unionByName(
        with_dense_ids(
            new_keys, "id", REGISTRATION_KEY, after=get_max_id(CUSTOMER, mart.customer)
        )
    )

    stored_stats = _aggregate_order_stats(
        mart.attach(mart.order_detail, PRODUCT, CATEGORY.key), "customer_id"
    )
    stored_stats = stored_stats.join(
        profiles.where(col("customer_id").isNotNull()), "customer_id"
    )
    purchases = export.purchases().dropna(subset=["order_date"])
    categories = build_name_lookup(PRODUCT, mart.product, CATEGORY.key)
    purchases = join_lookup(purchases, categories, "product_name", "left")
    export_stats = _aggregate_order_stats(
        purchases.withColumn("spelling", lower("name")), *REGISTRATION_KEY
    )
    category_rank = when(col(CATEGORY.key).isNotNull(), struct("lines", CATEGORY.key))
    mean, mean_square = (
        F.sum(sum_col) / F.sum("lines") for sum_col in ("day_sum", "square_sum")
    )
    order_features = (
        export_stats.union(stored_stats.select(export_stats.columns))
        .groupBy(*REGISTRATION_KEY)
        .agg(
            max_by(CATEGORY.key, category_rank).alias("favourite"),
            (mean - sqrt(greatest(mean_square - mean * mean, lit(0)))).alias(
                "early_day"
            ),
            F.max("last_day").alias("last_day"),
        )
    )
    return materialize(ids.join(order_features, REGISTRATION_KEY, "left"))


def _aggregate_order_stats(order_lines: DataFrame, *group_cols: str) -> DataFrame:
    day = unix_date("order_date")
    return order_lines.groupBy(*group_cols, CATEGORY.key).agg(
        count("*").alias("lines"),
        F.sum(day).alias("day_sum"),
        F.sum(F.pow(day, 2)).alias("square_sum"),
        F.max(day).alias("last_day"),
    )


def build_links_and_stays(registrations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return candidate links within each city, and the stays used to detect moves between cities.

    A link pairs an ``id`` with an ``other_id`` that may be the same person. Its ``evidence`` is:

    * ``same_name``: the same spelling in the same city.
    * ``similar_name``: an edit distance of at most two, in the same city or at the same address.

    The transitive closure is computed later, so linking each registration to one representative
    is enough and avoids generating all pairs in a group. A stay is the period during which a
    spelling places orders from a city. It has one row for its original ``spelling`` (preserved in
    ``as_written``) and one for each similar, more common spelling.
    """
    residents = materialize(
        registrations.groupBy(*RESIDENT_KEY).agg(
            F.min("id").alias("id"),
            min_by("favourite", "id").alias("favourite"),
            F.min("early_day").alias("early_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    corrections = materialize(_find_more_common_spellings(residents))

    def apply_corrections(df: DataFrame) -> DataFrame:
        """Emit each row once per similar, more common spelling. Only the rarer side fans out."""
        joined = join_lookup(df, corrections, "spelling")
        return joined.withColumn("spelling", col("commoner")).select(df.columns)

    def link_on_key(
        df: DataFrame, targets: DataFrame, join_key: list[str]
    ) -> DataFrame:
        return join_lookup(
            df, targets.select(*join_key, col("id").alias("other_id")), join_key
        )

    candidates = (
        ("same_name", link_on_key(registrations, residents, RESIDENT_KEY)),
        (
            "similar_name",
            link_on_key(apply_corrections(residents), residents, RESIDENT_KEY),
        ),
        (
            "similar_name",
            link_on_key(
                apply_corrections(registrations), registrations, REGISTRATION_KEY
            ),
        ),
    )
    links = union_all(
        pairs.select("id", "other_id", lit(evidence).alias("evidence"))
        for evidence, pairs in candidates
    )
    stays = residents.dropna(subset=[*RESIDENT_KEY, "early_day", "last_day"])
    stays = stays.withColumn("as_written", col("spelling"))
    return (
        links.where(col("id") != col("other_id")).distinct(),
        materialize(stays.union(apply_corrections(stays))),
    )


def _find_more_common_spellings(residents: DataFrame) -> DataFrame:
    """Map each ``spelling`` to every more common one (``commoner``) within two edits, in any city."""
    counts = materialize(residents.groupBy("spelling").count())
    pairs = similar_texts(counts, [], "spelling").join(counts, "spelling")
    pairs = pairs.join(counts.toDF("other_spelling", "other_count"), "other_spelling")
    other_rank = struct(
        col("other_count").alias("count"), col("other_spelling").alias("spelling")
    )
    ranks = struct("count", "spelling"), other_rank
    return pairs.select(
        least(*ranks).spelling.alias("spelling"),
        greatest(*ranks).spelling.alias("commoner"),
    )
