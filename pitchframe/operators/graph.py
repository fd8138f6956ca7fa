"""Graph algorithms built on joins and aggregations. Only the latest iteration stays materialized."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pitchframe.operators.groups import apply_to_bundles, split_by_size
from pitchframe.operators.joins import with_group_aggregates
from pitchframe.runtime import (
    advance_state,
    materialize_lookup,
    materialize,
    max_group_rows,
    release,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node of an undirected graph.

    `edges` has two columns of the same type. Each component is labelled with its minimum node ID.
    Self-loops are ignored.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every node points to its
    component's minimum. Both use only aggregations and joins, so the neighbours of a high-degree
    node are never collected in one task. Between steps, each task contracts its local edges, which
    eliminates most iterations.
    """
    pointers = materialize(
        _contract_locally(edges.toDF("node", "parent").where("node != parent"))
    )
    while not _is_star_forest(pointers):
        pointers = advance_state(pointers, _large_star)
        pointers = advance_state(
            pointers, lambda df: _contract_locally(_small_star(df))
        )
    members = pointers.selectExpr(
        "explode(array(node, parent)) AS node", "parent AS component"
    )
    return members.distinct()


def _is_star_forest(pointers: DataFrame) -> bool:
    memberships = pointers.selectExpr(
        "explode(array(node, parent)) AS member", "parent"
    )
    conflicts = memberships.groupBy("member").agg(
        expr("min(parent) != max(parent) AS disputed")
    )
    return conflicts.where("disputed").isEmpty()


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], expr("least(min(parent), node) AS least")
    )


def _large_star(pointers: DataFrame) -> DataFrame:
    symmetric_edges = pointers.selectExpr(
        "stack(2, node, parent, parent, node) AS (node, parent)"
    )
    larger_neighbours = _with_least_neighbour(symmetric_edges).where("parent > node")
    return larger_neighbours.selectExpr("parent AS node", "least AS parent").distinct()


def _small_star(pointers: DataFrame) -> DataFrame:
    reparented = _with_least_neighbour(pointers).selectExpr(
        "explode(array(node, parent)) AS node", "least AS parent"
    )
    return reparented.where("node != parent").distinct()


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract each bounded chunk of edges into a star forest with the same connectivity."""
    chunk_rows = max_group_rows(edges.sparkSession)

    def build_star_forest(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, node_ids = pd.factorize(
            pd.concat([chunk["node"], chunk["parent"]]), sort=True
        )
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        is_child = root != np.arange(len(node_ids))
        return pd.DataFrame(
            {"node": node_ids[is_child], "parent": node_ids[root[is_child]]}
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_rows:
                yield build_star_forest(pd.concat(buffer))
                buffer = []
        if buffer:
            yield build_star_forest(pd.concat(buffer))

    return edges.mapInPandas(contract_partition, edges.schema)


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve chains of (node, target) pairs to their terminal nodes, returning (node, end, hops).

    Each node has one target. A terminal node has no target or points to itself. `end` and `hops`
    are null for nodes on, or leading into, a cycle of two or more nodes. Pointer jumping doubles
    the distance covered in each iteration, so a chain of n nodes takes log n joins.
    """
    walks = materialize(
        pointers.toDF("node", "end").selectExpr(
            "node", "end", "if(node = end, 0L, 1L) AS hops", "node = end AS arrived"
        )
    )
    prev_unresolved = None
    num_unresolved = walks.where("NOT arrived").count()
    # Each iteration resolves at least one node until only chains that reach a cycle remain.
    while num_unresolved not in (0, prev_unresolved):
        walks = advance_state(walks, _double_pointers)
        prev_unresolved = num_unresolved
        num_unresolved = walks.where("NOT arrived").count()
    return walks.selectExpr(
        "node", "if(arrived, end, NULL) AS end", "if(arrived, hops, NULL) AS hops"
    )


def _double_pointers(walks: DataFrame) -> DataFrame:
    successors = walks.toDF("end", "nextEnd", "nextHops", "nextArrived")
    extended_walks = (
        walks.where("NOT arrived")
        .join(successors, "end", "left")
        .selectExpr(
            "node",
            "coalesce(nextEnd, end) AS end",
            "hops + coalesce(nextHops, 0) AS hops",
            "coalesce(nextArrived, true) AS arrived",
        )
    )
    return walks.where("arrived").unionByName(extended_walks)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank per graph, returning (graph, node, rank). Each graph's ranks sum to 1.

    `edges` has the string columns graph, source and target and a positive weight, and should be
    materialized. Dangling nodes distribute their rank evenly across all nodes of their graph.
    Graphs that fit in one task are solved in batches with NumPy, and larger ones with distributed
    joins. Both iterate until the ranks change by less than `tolerance`.
    """
    small, large = split_by_size(edges, "graph")
    ranks = _page_rank_in_tasks(small, damping, tolerance)
    return (
        ranks
        if large is None
        else ranks.union(_page_rank_by_joins(large, damping, tolerance))
    )


def _page_rank_in_tasks(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    def compute_ranks(bundle: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.MultiIndex.from_arrays(
            [
                np.tile(bundle["graph"], 2),
                np.concatenate([bundle["source"], bundle["target"]]),
            ]
        )
        keys = (
            endpoints.codes[0].astype(np.int64) * len(endpoints.levels[1])
            + endpoints.codes[1]
        )
        _, first_idx, codes = np.unique(keys, return_index=True, return_inverse=True)
        source, target = codes.reshape(2, -1)
        graph = endpoints.codes[0][first_idx]
        num_nodes = len(first_idx)
        weight = bundle["weight"].to_numpy(float)
        transition_prob = damping * weight / np.bincount(source, weight)[source]
        graph_size = np.bincount(graph)[graph]
        rank, delta = 1 / graph_size, np.inf
        while delta >= tolerance:
            inflow = np.bincount(target, rank[source] * transition_prob, num_nodes)
            new_rank = inflow + (1 - np.bincount(graph, inflow)[graph]) / graph_size
            rank, delta = new_rank, np.bincount(graph, np.abs(new_rank - rank)).max()
        return (
            endpoints[first_idx]
            .to_frame(index=False, name=["graph", "node"])
            .assign(rank=rank)
        )

    return apply_to_bundles(
        edges, "graph", compute_ranks, "graph STRING, node STRING, rank DOUBLE"
    )


def _page_rank_by_joins(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    outgoing = with_group_aggregates(
        edges, ["graph", "source"], expr("sum(weight) AS total")
    )
    share_sql = f"{damping}D * weight / total AS share"
    transitions = materialize(
        outgoing.selectExpr("graph", "source AS node", "target", share_sql)
    )
    nodes = edges.selectExpr(
        "graph", "explode(array(source, target)) AS node"
    ).distinct()
    sizes = materialize_lookup(nodes.groupBy("graph").count())
    ranks = materialize(
        nodes.join(sizes, "graph").selectExpr("graph", "node", "1 / count AS rank")
    )
    delta, rank_dependencies = np.inf, [ranks]
    while delta >= tolerance:
        contributions = transitions.join(ranks, ["graph", "node"]).selectExpr(
            "graph", "target AS node", "rank * share AS inflow", "0D AS rank"
        )
        inflows = materialize(
            contributions.unionByName(
                ranks.selectExpr("graph", "node", "0D AS inflow", "rank")
            )
            .groupBy("graph", "node")
            .agg(expr("sum(inflow) AS inflow"), expr("sum(rank) AS previous"))
        )
        # Evenly redistribute the rank not sent along edges: teleportation and dangling-node mass.
        base_rank = inflows.groupBy("graph").agg(
            expr("(1 - sum(inflow)) / count(*) AS rest")
        )
        base_rank = materialize_lookup(base_rank)
        release(*rank_dependencies)
        rank_dependencies = [inflows, base_rank]
        ranks = inflows.join(base_rank, "graph").withColumn(
            "rank", expr("inflow + rest")
        )
        graph_deltas = ranks.groupBy("graph").agg(
            expr("sum(abs(rank - previous)) AS change")
        )
        delta = graph_deltas.agg(F.max("change")).first()[0]
    return ranks.select("graph", "node", "rank")
