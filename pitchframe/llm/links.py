"""Group similarity join edges into connected components without enumerating all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from pitchframe.operators.graph import connected_components
from pitchframe.runtime import materialize, max_group_rows


class UnionFind:
    """Union-find over the rows of one task. Reduces any number of edges to at most one per row."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the set of each row in `left` with that of the corresponding row in `right`."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace `least_id` with `component_id`, the minimum `least_id` in the connected component.

    `nodes` has one row per `node`, and `edges` has two node columns. Both should be materialized.
    Every join is between materialized tables, so Spark can split a skewed component.
    """
    # The more edges a task contracts at once, the fewer iterations are needed.
    num_partitions = max(
        math.ceil(edges.count() / max_group_rows(edges.sparkSession)), 1
    )
    components = connected_components(edges.coalesce(num_partitions))
    node_components = materialize(
        nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    min_ids = materialize(
        node_components.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
    )
    return node_components.join(min_ids, "component").drop("component", "least_id")
