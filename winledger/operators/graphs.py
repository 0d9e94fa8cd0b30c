"""Iterative graph algorithms on edge tables. Intermediate state is materialized to truncate lineage."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from winledger.operators.joins import Salting, lookup_join
from winledger.sources.scratch import checkpoint, materialize_scratch_table

DAMPING = 0.85

_STEPS_PER_CYCLE = 10
_MAX_CYCLES = 150


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm does not converge within its iteration limit."""


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node that points to a smaller node has no other edge."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) as (node, neighbour)"
    )
    degrees = symmetric_edges.groupBy("node").agg(
        count("*").alias("edges"), F.min("neighbour").alias("least")
    )
    return degrees.filter("least < node and edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge table, return each ``node`` with the smallest node in its component as ``root``.

    Root nodes are omitted. This alternates the large-star and small-star steps of Kiveris et al.
    (2014), so even long chains converge in a few iterations, and the number of edges never grows.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize_scratch_table(edges.filter("node > root").distinct(), "edges")
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        large_star = lookup_join(edges, min_neighbours, ["root"]).select(
            "node", coalesce("lowest", "root").alias("root")
        )
        min_neighbours = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
        small_star = lookup_join(large_star, min_neighbours, ["node"]).selectExpr(
            "if(root = lowest, node, root) as node", "lowest as root"
        )
        edges = materialize_scratch_table(small_star.distinct(), "edges")
    return edges


def _weighted_sum_sql(terms: Sequence[str], weights: Sequence[float]) -> str:
    return " + ".join(
        f"({float(weight)!r}d) * {term}" for term, weight in zip(terms, weights)
    )


def _extrapolation_weights(state: DataFrame, deltas: Sequence[str]) -> np.ndarray:
    """Return the weights, summing to one, that minimise the norm of the weighted sum of a cycle's deltas."""
    dot_products = ", ".join(
        f"coalesce(sum({left} * {right}), 0d)" for left in deltas for right in deltas
    )
    gram = np.reshape(
        state.selectExpr(f"array({dot_products})").first()[0],
        (len(deltas), len(deltas)),
    )
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(len(deltas))[-1]
    # Successive deltas are nearly collinear; normalising them and adding a small ridge term keeps the system solvable.
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(deltas))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def solve_fixed_point(
    nodes: DataFrame, weights: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Solve ``value = constant + the weighted sum of other nodes' values`` for every node.

    ``nodes`` has ``node`` and ``constant``; ``weights`` has ``source``, ``target`` and ``weight``, and must be
    a contraction. The result has ``node`` and ``value``.

    Each step propagates all values along the edges, using one join and one shuffle. Every few steps, the
    iterates are combined to minimise the residual (reduced rank extrapolation), which converges in far fewer
    steps than plain iteration. This only requires collecting a small Gram matrix to the driver.
    """
    # Self-loops carry each node's constant and previous values, so a step needs no second join.
    self_loops = nodes.selectExpr(
        "node as source", "node as target", "0d as weight", "constant", "true as is_own"
    )
    edges = materialize_scratch_table(
        self_loops.unionByName(
            weights.selectExpr("*", "0d as constant", "false as is_own")
        ),
        "links",
    )
    salting = Salting.of_one_side(edges, ["source"])
    salted_edges = salting.spread(edges, side=0)
    value_cols = [f"value_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
    deltas = [
        f"({after} - {before})" for before, after in zip(value_cols, value_cols[1:])
    ]

    def propagate(state: DataFrame, step: int) -> DataFrame:
        previous_values = (
            expr(f"max(if(is_own, {value_col}, null)) as {value_col}")
            for value_col in value_cols[:step]
        )
        incoming = salted_edges.join(
            salting.spread(state).hint("shuffle_hash"), salting.join_keys
        )
        return incoming.groupBy(expr("target as source")).agg(
            *previous_values,
            expr(
                f"sum(constant + weight * {value_cols[step - 1]}) as {value_cols[step]}"
            ),
        )

    solution = edges.filter("is_own").selectExpr("source as node", "constant as value")
    for _ in range(_MAX_CYCLES):
        state = solution.toDF("source", value_cols[0])
        for step in range(1, len(value_cols)):
            state = propagate(state, step)
        state = checkpoint(state)
        coefficients = _extrapolation_weights(state, deltas)
        solution = state.selectExpr(
            "source as node",
            f"{_weighted_sum_sql(value_cols[1:], coefficients)} as value",
        )
        if state.filter(
            f"abs({_weighted_sum_sql(deltas, coefficients)}) > {tolerance} * greatest(abs({value_cols[-1]}), 1)"
        ).isEmpty():
            return solution
    raise ConvergenceError(
        f"Values still change after {_MAX_CYCLES * _STEPS_PER_CYCLE} steps"
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and a positive ``weight``.

    Dangling nodes distribute their score uniformly over all nodes. That scales every score by the same factor,
    so it needs no extra edges: the scores are solved without it and then normalised to sum to one.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("weight")
    )
    raw_scores = solve_fixed_point(
        nodes.selectExpr("node", "1d as constant"), transitions
    )
    (total,) = raw_scores.agg(F.sum("value")).first()
    return raw_scores.select("node", (col("value") / (total or 1.0)).alias("score"))
