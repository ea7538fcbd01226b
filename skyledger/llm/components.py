"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only a node's smallest neighbour, which is aggregated before the shuffle and joined back, so no adjacency
list has to fit in a single task. Even a long chain converges in a roughly logarithmic number of steps.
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

from skyledger.operators.joins import join_null_safe
from skyledger.storage.scratch import checkpoint_reliably


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component. Roots have no row."""
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = checkpoint_reliably(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_reliably(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return (
        join_null_safe(edges, min_neighbours, ["root"], "left")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_null_safe(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return node_stats.filter((col("points") == 1) & (col("edges") > 1)).count() == 0
