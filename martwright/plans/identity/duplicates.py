"""Rule-based detection of duplicate customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from martwright.functions.money import total_amount
from martwright.functions.text import full_name
from martwright.mart import Mart
from martwright.operators.components import connected_components
from martwright.operators.edit_distance import similar_texts
from martwright.operators.joins import join_lookup
from martwright.operators.pairs import expand_group_pairs
from martwright.sources.scratch import keeps_only_result, materialize

CITY_KEY = ["country_id", "city"]


def get_customers_with_city(customers: DataFrame) -> DataFrame:
    """Return customers with a non-empty city, along with their lowercased ``name``."""
    return customers.where(col("city") != "").select(
        *CITY_KEY, lower(full_name()).alias("name"), "customer_id", "address"
    )


def find_similar_name_pairs(customers: DataFrame) -> DataFrame:
    """Return pairs of customers in the same city whose lowercased names are within two edits.

    Matching runs on distinct names, and only the matches are expanded to customer pairs. Pair
    generation for a frequent name is spread across many tasks.
    """
    with_city = get_customers_with_city(customers)
    exact_matches = (
        with_city.groupBy(*CITY_KEY, "name")
        .count()
        .where(col("count") > 1)
        .select(
            *CITY_KEY, "name", col("name").alias("other_name"), lit(0).alias("distance")
        )
    )
    group = struct(*CITY_KEY, "name").alias("group")
    other_group = struct(*CITY_KEY, col("other_name").alias("name")).alias(
        "other_group"
    )
    name_matches = similar_texts(with_city, CITY_KEY, "name").unionByName(exact_matches)
    links = name_matches.select(group, other_group, "distance")
    left, right = col("one"), col("other")
    return (
        expand_group_pairs(links, with_city.select(group, "customer_id", "address"))
        .where((col("distance") > 0) | (left.customer_id < right.customer_id))
        .select(
            least(left.customer_id, right.customer_id).alias("customer_id"),
            greatest(left.customer_id, right.customer_id).alias("other_customer_id"),
            col("distance").cast("long"),
            ((left.address == right.address) & (left.address != "")).alias(
                "same_address"
            ),
        )
    )


@keeps_only_result
def identity_groups(mart: Mart) -> DataFrame:
    """Group customers transitively connected by a shared name or address within a country.

    Each customer is linked only to the lowest id with the same match key, so an address shared by
    thousands of customers produces thousands of edges rather than millions.
    """
    first_name, last_name, city, address = map(
        lower, ("first_name", "last_name", "city", "address")
    )
    match_keys = array(
        array(first_name, last_name), when(address != "", array(city, address))
    )
    key_columns = ["country_id", "kind", "trait"]
    customer_keys = mart.customer.select(
        "customer_id", "country_id", posexplode(match_keys).alias("kind", "trait")
    ).where(col("trait").isNotNull())
    shared_keys = materialize(
        customer_keys.groupBy(*key_columns)
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("bearers"))
        .where(col("bearers") > 1)
    )
    edges = join_lookup(customer_keys, shared_keys, key_columns).select(
        "customer_id", "first_id"
    )
    components = connected_components(edges).toDF("customer_id", "root")

    amounts = mart.priced_lines().groupBy("customer_id").agg(total_amount())
    members = materialize(
        mart.customer.join(components, "customer_id", "left")
        .join(amounts, "customer_id", "left")
        .select(
            "customer_id", coalesce("root", "customer_id").alias("group_id"), "amount"
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        coalesce(F.sum("amount"), lit(0)).cast("double").alias("group_total"),
    )
    return join_lookup(members, groups, "group_id").select(
        "customer_id", "group_id", "group_size", "group_total"
    )
