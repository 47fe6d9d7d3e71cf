"""Group linked near-duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from skillatlas.plans.components import connected_components
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import measure


class UnionFind:
    """Union-find over ``range(size)``, for the edges found within a single task.

    A task emits each node's root instead of its edges, so dense components cost no more than chains.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.roots[a], self.roots[b]
            roots_differ = a != b
            if not roots_differ.any():
                return
            a, b = a[roots_differ], b[roots_differ]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def add_component_leaders(
    nodes: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add a ``leader`` column: the smallest ``id_column`` value in each node's connected component.

    ``edges`` has columns ``(a, b)``. ``nodes`` has one row per ``node`` and is read twice. The
    leader is null only if every id in the component is null.
    """
    components = measure(
        attach(connected_components(edges), nodes.select("node", id_column), "node"),
        as_table=True,
    )
    leaders = components.frame.groupBy("component").agg(
        F.min(id_column).alias("leader")
    )
    node_leaders = attach(components.frame, leaders, "component").select(
        "node", "leader"
    )
    return attach(nodes, node_leaders, "node", "left").withColumn(
        "leader", coalesce("leader", id_column)
    )
