"""Connected components using the alternating star contractions of Kiveris et al. (2014).

Each iteration roughly halves path lengths and never increases the edge count. Every step is an
aggregation and a many-to-one join, so even a node with a third of all edges is not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from martwright.operators.joins import join_lookup
from martwright.sources.scratch import keeps_only_result, materialize, release


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its connected component.

    ``pairs_df`` is an edge list with two id columns. Roots and isolated nodes get no output row.
    """
    oriented_df = pairs_df.select(
        greatest(*pairs_df.columns), least(*pairs_df.columns)
    ).toDF("node", "root")
    edges = materialize(oriented_df.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = _contract_edges(edges)
        release(previous_edges)
    return edges


@keeps_only_result
def _contract_edges(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_shortcut_edges(edges)))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of its smaller neighbours, if any."""
    next_hop_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, next_hop_df, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, _min_neighbours(edges), "node")
        .select(node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("has_root", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("degree")
    )
    return degrees_df.where((col("has_root") == 1) & (col("degree") > 1)).isEmpty()
