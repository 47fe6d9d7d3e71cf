"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import Measured, materialize_as_table, measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected edge list ``(a, b)``.

    Each iteration contracts every node into its neighbour with the lowest hash. This removes a
    constant fraction of the nodes, so even a long chain converges in O(log n) iterations. The
    component label is an arbitrary node of the component. Nodes with only a self-loop are excluded.
    """
    parent_mappings: list[Measured] = []
    remaining_edges = _canonicalize_edges(edges)
    while remaining_edges.rows:
        parents = _find_min_hash_neighbours(
            remaining_edges.frame, salt=len(parent_mappings)
        )
        parent_mappings.append(parents)
        contracted = remaining_edges.frame
        for endpoint in ("a", "b"):
            lookup = parents.select(col("node").alias(endpoint), "component")
            contracted = attach(contracted, lookup, endpoint).withColumn(
                endpoint, col("component")
            )
            contracted = contracted.drop("component")
        remaining_edges = _canonicalize_edges(contracted)

    if not parent_mappings:
        return remaining_edges.frame.select(
            col("a").alias("node"), col("b").alias("component")
        )
    labels = parent_mappings[0].frame
    for parents in parent_mappings[1:]:
        next_labels = parents.select(
            col("node").alias("component"), col("component").alias("next")
        )
        labels = attach(labels, next_labels, "component", "left").select(
            "node", coalesce("next", "component").alias("component")
        )
        if not next_labels.fits_broadcast:
            labels = materialize_as_table(labels)
    return labels


def _canonicalize_edges(edges: DataFrame) -> Measured:
    non_loop_edges = edges.where(col("a") != col("b"))
    ordered = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return measure(ordered.distinct(), as_table=True)


def _find_min_hash_neighbours(edges: DataFrame, salt: int) -> Measured:
    def hash_node(endpoint: str):
        return struct(
            xxhash64(endpoint, lit(salt)).alias("hash"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_node("a"), hash_node("b")).alias("offer"),
    )
    parents = candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    return measure(parents, as_table=True)
