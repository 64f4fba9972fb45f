"""Match probability model for candidate links.

Each link is scored against the chance that unrelated people agree as closely, which is high for
common names and large cities. The match rate of each comparison pattern is estimated from
unlabeled data by expectation maximization, following Fellegi and Sunter (1969).
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from martwright.functions.text import name_parts
from martwright.operators.frames import literal_table
from martwright.operators.joins import join_lookup
from martwright.plans.identity.moves import MOVE, MOVE_WITH_TYPO
from martwright.plans.identity.registrations import CITY_KEY
from martwright.sources.scratch import materialize

PATTERN_COLUMNS = ["evidence", "place", "taste"]
EM_ITERATIONS = 50
# Assumed maximum registrations per person under one name; any excess counts as other people.
REGISTRATIONS_PER_PERSON = 5
# Approximate number of possible misspellings of a name, which makes any specific one rare.
TYPOS_PER_NAME = 500
# Maps each relative frequency (share of all registrations) to the columns it is computed over.
FREQUENCY_ATTRIBUTES = {
    "spelling_share": ["spelling"],
    "first_share": ["first_name"],
    "last_share": ["last_name"],
    "country_share": ["country"],
    "city_share": CITY_KEY,
    "address_share": [*CITY_KEY, "address"],
    "favourite_share": ["favourite"],
}


def score_links(
    links: DataFrame, blocks: DataFrame, registrations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Score links and move blocks with the ``probability`` that both sides are the same person.

    Each block is weighted by its ``pairs`` count, which gives the same model as enumerating them.
    """
    links = links.withColumn("pairs", lit(1))
    links = materialize(links.unionByName(blocks, allowMissingColumns=True))
    population = max(registrations.count(), 1)
    linked_ids = links.select(explode(array("id", "other_id")).alias("id")).distinct()
    linked = materialize(registrations.join(linked_ids, "id", "left_semi"))
    features = materialize(_with_frequencies(linked, registrations, population))
    features_by_id = features.select("id", struct(*features.columns))
    for key, side in (("id", "one"), ("other_id", "other")):
        links = join_lookup(links, features_by_id.toDF(key, side), key)
    comparisons = materialize(_compare_links(links).drop("one", "other"))
    rates = broadcast(_estimate_match_rates(comparisons, population))
    probability = col("rate") / (col("rate") + col("chance"))
    scored = comparisons.join(rates, PATTERN_COLUMNS).withColumn(
        "probability", probability
    )
    return scored.where(~_is_move()), scored.where(_is_move())


def _is_move() -> Column:
    return col("evidence").isin(MOVE, MOVE_WITH_TYPO)


def _compare_links(links: DataFrame) -> DataFrame:
    """Add the ``place`` and ``taste`` comparison levels for ``one`` and ``other``.

    These compare location and favourite category. ``chance`` is the expected number of unrelated
    people who agree as closely with ``one``.
    """

    def columns_match(*columns: str) -> Column:
        return array(*(f"one.{c}" for c in columns)) == array(
            *(f"other.{c}" for c in columns)
        )

    def make_level(name: str, chance: Column | float) -> Column:
        return struct(lit(name).alias("name"), lit(chance).alias("chance"))

    has_address = col("one.address") != ""
    location_level = (
        when(col("abroad"), make_level("abroad", 1.0))
        .when(_is_move(), make_level("country", col("one.country_share")))
        .when(
            columns_match(*CITY_KEY, "address") & has_address,
            make_level("address", col("one.address_share")),
        )
        .otherwise(make_level("city", col("one.city_share")))
    )
    same_favourite = col("one.favourite") == col("other.favourite")
    # For a move, the chance of a random mismatch is based on the later stay's favourite category.
    later_stay = when(~col("backwards"), col("other")).otherwise(col("one"))
    favourite_level = (
        when(same_favourite, make_level("same", col("one.favourite_share")))
        .when(
            ~same_favourite, make_level("different", 1 - later_stay["favourite_share"])
        )
        .otherwise(make_level("unknown", 1.0))
    )
    # Without a shared location, a spelling made of a common first and last name is more likely
    # to be a different person than a typo.
    similar_name_count = TYPOS_PER_NAME * least(
        "one.by_known_halves", "other.by_known_halves"
    )
    typo_collisions = when(col("evidence") == MOVE_WITH_TYPO, similar_name_count)
    name_collisions = greatest("one.namesakes", "other.namesakes", typo_collisions)
    chance = name_collisions * location_level["chance"] * favourite_level["chance"]
    return links.withColumns(
        {
            "place": location_level["name"],
            "taste": favourite_level["name"],
            "chance": chance,
        }
    )


def _with_frequencies(
    linked: DataFrame, all_registrations: DataFrame, population: int
) -> DataFrame:
    """Add the :data:`FREQUENCY_ATTRIBUTES` shares and the expected number of ``namesakes``."""
    hashes = (
        struct(lit(name), xxhash64(*columns))
        for name, columns in FREQUENCY_ATTRIBUTES.items()
    )
    attributes = inline(array(*hashes)).alias("trait", "value")

    def explode_attributes(registrations: DataFrame) -> DataFrame:
        return registrations.withColumns(name_parts("spelling")).select(
            "id", attributes
        )

    counts = materialize(
        explode_attributes(all_registrations).groupBy("trait", "value").count()
    )
    frequencies = (
        join_lookup(explode_attributes(linked), counts, ["trait", "value"])
        .groupBy("id")
        .pivot("trait", list(FREQUENCY_ATTRIBUTES))
        .agg(F.max("count") / population)
    )
    enriched = linked.join(frequencies, "id")
    # Placeholders such as "cash customer" are far more common than their first and last name
    # frequencies predict.
    expected = col("first_share") * col("last_share") * population
    observed = col("spelling_share") * population - REGISTRATIONS_PER_PERSON
    first, last = (
        col(column) - col("spelling_share") for column in ("first_share", "last_share")
    )
    return enriched.withColumns(
        {
            "namesakes": greatest(expected, observed),
            "by_known_halves": first * last * population,
        }
    )


def _estimate_match_rates(links: DataFrame, population: int) -> DataFrame:
    """Estimate the ``rate`` of true matches per registration for each comparison pattern.

    A link is a true match with probability ``rate / (rate + chance)``, and the sum of these
    probabilities divided by the population gives the rate again. The fixed-point iteration runs
    on a histogram of ``chance`` with four bins per power of two. Its size is bounded by the small
    number of patterns and the range of a double.
    """
    chance_bin = F.pow(2, F.round(log2("chance") * 4) / 4)
    histograms = defaultdict(list)
    for *pattern, chance, count in (
        links.groupBy(*PATTERN_COLUMNS, chance_bin).sum("pairs").collect()
    ):
        histograms[tuple(pattern)].append((chance, count))
    rates = []
    for pattern, histogram in histograms.items():
        rate = 1.0
        for _ in range(EM_ITERATIONS):
            rate = (
                sum(count * rate / (rate + chance) for chance, count in histogram)
                / population
            )
        rates.append({**dict(zip(PATTERN_COLUMNS, pattern)), "rate": rate})
    schema = "evidence string, place string, taste string, rate double"
    return literal_table(links.sparkSession, rates, schema)
