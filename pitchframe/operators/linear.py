"""Solver for sparse, symmetric, diagonally dominant linear systems represented as graphs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pitchframe.operators.graph import connected_components
from pitchframe.operators.groups import apply_to_bundles, split_by_size
from pitchframe.runtime import materialize, release


def solve_laplacian(
    edges: DataFrame, ridge: float, tolerance: float = 1e-9
) -> DataFrame:
    """Solve a ridge-regularized Laplacian system, returning (node, value) pairs that satisfy:

        ridge * value + sum(weight * (value - neighbour's value)) = sum(load)

    `edges` has the string columns node and neighbour, a positive weight and a load. It lists each
    edge in both directions and should be materialized. Values are accurate to `tolerance / ridge`.

    Connected components are independent systems. Those that fit in one task are solved in batches
    with NumPy, and larger ones with distributed joins. Both use the conjugate gradient method with
    a Jacobi (diagonal) preconditioner.
    """
    components = connected_components(
        edges.where("node < neighbour").select("node", "neighbour")
    )
    small, large = split_by_size(
        materialize(edges.join(components, "node")), "component"
    )
    values = _solve_in_tasks(small, ridge, tolerance)
    if large is None:
        return values
    return values.union(
        _solve_by_joins(materialize(large.drop("component")), ridge, tolerance)
    )


def _solve_in_tasks(edges: DataFrame, ridge: float, tolerance: float) -> DataFrame:
    def solve(bundle: pd.DataFrame) -> pd.DataFrame:
        node, node_ids = pd.factorize(bundle["node"])
        neighbour = node_ids.get_indexer(bundle["neighbour"])
        weight = bundle["weight"].to_numpy(float)
        diagonal = ridge + np.bincount(node, weight)
        residual = np.bincount(node, bundle["load"].to_numpy(float))
        solution = np.zeros(len(node_ids))
        direction = residual / diagonal
        rho = (residual * direction).sum()
        while np.abs(residual).max() > tolerance:
            matvec = diagonal * direction - np.bincount(
                node, weight * direction[neighbour]
            )
            alpha = rho / (direction * matvec).sum()
            solution += alpha * direction
            residual -= alpha * matvec
            rho, prev_rho = (residual * residual / diagonal).sum(), rho
            direction = residual / diagonal + rho / prev_rho * direction
        return pd.DataFrame({"node": node_ids, "value": solution})

    return apply_to_bundles(edges, "component", solve, "node STRING, value DOUBLE")


def _solve_by_joins(edges: DataFrame, ridge: float, tolerance: float) -> DataFrame:
    """Solve with the conjugate gradient variant of Chronopoulos and Gear (1989).

    Each iteration needs one join-based matrix-vector product and one global aggregation.
    """
    state = (
        edges.groupBy("node")
        .agg(
            (F.sum("weight") + float(ridge)).alias("diagonal"),
            F.sum("load").alias("residual"),
        )
        .selectExpr("*", "0D AS value", "0D AS direction", "0D AS image")
    )
    alpha = 1.0
    prev_rho = np.inf
    last_materialized = state
    while True:
        preconditioned = state.selectExpr(
            "node AS neighbour", "residual / diagonal AS scaled"
        )
        edges_by_node = edges.join(preconditioned, "neighbour").groupBy("node")
        with_sums = state.join(
            edges_by_node.agg(expr("sum(weight * scaled) AS pull")), "node"
        )
        state = materialize(
            with_sums.withColumn("product", expr("residual - pull")).drop("pull")
        )
        release(last_materialized)
        last_materialized = state
        rho, curvature, max_residual = state.selectExpr(
            "sum(residual * residual / diagonal)",
            "sum(product * residual / diagonal)",
            "max(abs(residual))",
        ).first()
        if max_residual <= tolerance:
            return state.select("node", "value")
        beta = rho / prev_rho
        alpha = rho / (curvature - beta * rho / alpha)
        prev_rho = rho
        with_direction = state.selectExpr(
            *("node", "diagonal", "residual", "value"),
            f"residual / diagonal + {beta!r}D * direction AS direction",
            f"product + {beta!r}D * image AS image",
        )
        state = with_direction.withColumns(
            {
                "value": expr(f"value + {alpha!r}D * direction"),
                "residual": expr(f"residual - {alpha!r}D * image"),
            }
        )
