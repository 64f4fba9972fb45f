"""Candidate moves: pair each stay with every stay in another city that ended before it began.

The evidence is ``move`` for identical spellings and ``move_with_typo`` for spellings at most two
edits apart. Customers with the same name who order from different cities at the same time are
never paired.

A common name produces too many pairs to enumerate. However, the model assigns the same
probability to all of a stay's candidates that share a spelling and favourite category and are
either all in its country or all abroad. Each such *block* is therefore counted and scored first,
and only the probable blocks are expanded into pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    size,
    stack,
    struct,
    when,
)

from martwright.operators.joins import join_lookup
from martwright.operators.ordering import with_running_totals
from martwright.plans.identity.registrations import CITY_KEY
from martwright.sources.scratch import materialize

MOVE, MOVE_WITH_TYPO = "move", "move_with_typo"
# Orders from the old and new locations may overlap by this many days.
MOVE_WINDOW_DAYS = 31
_BLOCKING_KEY = ["spelling", "favourite", "backwards"]
# Length of the [country, city] prefix that identifies an area at each level.
_WORLD, _COUNTRY, _CITY = _DEPTHS = range(3)


def build_move_blocks(stays: DataFrame) -> DataFrame:
    """Build the blocks for each stay ``id``, with their ``evidence`` and ``pairs`` count.

    A block's candidates are either all ``abroad`` or all domestic, and share the spelling and
    favourite category of ``other_id``. They precede the stay if ``backwards`` is true and follow
    it otherwise. They are counted with a running total per area, which avoids generating pairs.
    """
    candidates = _build_candidate_side(stays)
    candidate_groups = candidates.groupBy(*_BLOCKING_KEY).agg(
        F.min("id").alias("other_id"), F.min("day").alias("first")
    )
    probes = join_lookup(
        _build_probe_side(stays), candidate_groups, ["spelling", "backwards"]
    )
    probes = materialize(probes.where(col("first") < col("day")).drop("first"))
    matched_candidates = join_lookup(
        candidates, probes.select(*_BLOCKING_KEY).distinct(), _BLOCKING_KEY, "left_semi"
    )
    events = (
        probes.withColumn("counts", lit(0))
        .unionByName(
            matched_candidates.withColumn("counts", lit(1)), allowMissingColumns=True
        )
        .withColumn("area", explode(array(*map(_location_prefix, _DEPTHS))))
    )
    sort_keys = ["day", "counts", "id"]
    running_counts = with_running_totals(
        events, [*_BLOCKING_KEY, "area"], sort_keys, found=col("counts")
    )
    world_count, country_count, city_count = (
        F.sum(when(size("area") == n, col("found"))) for n in _DEPTHS
    )
    blocks = stack(lit(2), lit(False), "inland", lit(True), "foreign")
    return (
        running_counts.where("counts = 0")
        .groupBy(*probes.columns)
        .agg(
            (country_count - city_count).alias("inland"),
            (world_count - country_count).alias("foreign"),
        )
        .select(*probes.columns, blocks.alias("abroad", "pairs"))
        .where("pairs > 0")
    )


def expand_move_pairs(blocks: DataFrame, stays: DataFrame) -> DataFrame:
    """Expand scored ``blocks`` into pairs of stays.

    In each pair, stay ``id`` began ``gap`` days after stay ``other_id`` ended.
    """
    candidates = _build_candidate_side(stays).select(
        *_BLOCKING_KEY,
        explode(array(_location_prefix(_WORLD), _location_prefix(_COUNTRY))).alias(
            "area"
        ),
        struct("id", "home", "day").alias("partner"),
    )
    depth = when(col("abroad"), _WORLD).otherwise(_COUNTRY)
    backwards = col("backwards")
    probe_id = col("id")
    candidate_id = col("partner.id")
    return (
        join_lookup(
            blocks.withColumn("area", _location_prefix(depth)),
            candidates,
            [*_BLOCKING_KEY, "area"],
        )
        .where(col("partner.day") < col("day"))
        .where(get("partner.home", depth) != get("home", depth))
        .select(
            when(backwards, probe_id).otherwise(candidate_id).alias("id"),
            when(backwards, candidate_id).otherwise(probe_id).alias("other_id"),
            (col("day") - col("partner.day")).alias("gap"),
            "probability",
        )
    )


def _build_probe_side(stays: DataFrame) -> DataFrame:
    """Build the probe side of the move join.

    The rarer spelling probes in both directions, so rows with the more common spelling are never
    replicated.
    """
    is_misspelt = col("as_written") != col("spelling")
    evidence = when(is_misspelt, MOVE_WITH_TYPO).otherwise(MOVE)
    return (
        _explode_directions(stays, col("early_day"), _earliest_move_day())
        .where(col("backwards") | is_misspelt)
        .select(
            "id", "spelling", "backwards", "home", "day", evidence.alias("evidence")
        )
    )


def _build_candidate_side(stays: DataFrame) -> DataFrame:
    candidates = stays.where(col("as_written") == col("spelling"))
    # Join keys must not be null, so unknown favourites become "" and form their own blocks.
    candidates = candidates.withColumn(
        "favourite", coalesce(col("favourite").cast("string"), lit(""))
    )
    return _explode_directions(
        candidates, _earliest_move_day(), col("early_day")
    ).select("id", *_BLOCKING_KEY, "home", "day")


def _explode_directions(
    stays: DataFrame, backward_day: Column, forward_day: Column
) -> DataFrame:
    """Emit a backward and a forward row for each stay.

    Forward days are negated, so a matching candidate always has the lower ``day``.
    """
    directions = stack(lit(2), lit(True), backward_day, lit(False), -forward_day)
    return stays.select(
        "*", array(*CITY_KEY).alias("home"), directions.alias("backwards", "day")
    )


def _earliest_move_day() -> Column:
    return greatest(col("last_day") - MOVE_WINDOW_DAYS, "early_day")


def _location_prefix(depth: Column | int) -> Column:
    return F.slice("home", 1, depth)
