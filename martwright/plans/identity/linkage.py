"""Probabilistic record linkage of stored and exported customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, row_number

from martwright.mart import Mart
from martwright.operators.components import connected_components
from martwright.operators.joins import join_lookup
from martwright.plans.identity.link_model import score_links
from martwright.plans.identity.moves import build_move_blocks, expand_move_pairs
from martwright.plans.identity.registrations import (
    REGISTRATION_KEY,
    build_customer_profiles,
    build_links_and_stays,
    build_registrations,
)
from martwright.sources.export import Export
from martwright.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def link_customers(
    export: Export, mart: Mart, min_probability: float = 0.5
) -> DataFrame:
    """Assign a ``person_id`` to every stored customer and every distinct exported customer.

    Registrations transitively connected by links of at least ``min_probability`` are one person.
    A person's id is their lowest stored ``customer_id``, or else an id above all stored ids. A
    customer who is new to a city is scored against all customers with the same or a similar name
    who have stopped ordering.
    """
    profiles = materialize(build_customer_profiles(export, mart))
    registrations = build_registrations(profiles, export, mart)
    links, stays = build_links_and_stays(registrations)
    links, blocks = (
        scored.where(col("probability") >= min_probability)
        for scored in score_links(links, build_move_blocks(stays), registrations)
    )
    moves = _select_best_moves(expand_move_pairs(blocks, stays))
    components = connected_components(links.select("id", "other_id").union(moves)).toDF(
        "id", "root"
    )
    person_ids = registrations.join(components, "id", "left").select(
        *REGISTRATION_KEY, coalesce("root", "id").alias("person_id")
    )
    return join_lookup(profiles, materialize(person_ids), REGISTRATION_KEY).select(
        "source", "customer_id", "name", "address", "city", "country", "person_id"
    )


def _select_best_moves(moves: DataFrame) -> DataFrame:
    """Keep the most probable moves, so each stay has at most one successor and one predecessor.

    Ties are broken by the smallest time gap, which keeps a series of moves in one chain.
    """
    for partition_key, tiebreaker in (("other_id", "id"), ("id", "other_id")):
        window = Window.partitionBy(partition_key).orderBy(
            desc("probability"), "gap", tiebreaker
        )
        moves = moves.withColumn("choice", row_number().over(window)).where(
            col("choice") == 1
        )
    return moves.select("id", "other_id")
