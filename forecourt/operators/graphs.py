"""Solve for the steady-state flow in a graph using only joins and aggregations on the node vector.

Edges are mapped to numeric node ids and materialized once. Each iteration propagates the residual
several hops in one Spark job, then applies the linear combination of those hops that minimises the
residual (restarted GMRES). This needs a fraction of the hops that fixed-point iteration would.
"""

import logging
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from forecourt.scratch import IterationCheckpoint, materialize, materialize_result

log = logging.getLogger(__name__)

HOPS_PER_ITERATION = 8
TOLERANCE = 1e-10
STALL_THRESHOLD = 0.5


def _propagate_residuals(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's residual as ``hop0`` and the amount it receives after n hops as ``hop<n>``.

    Each node has a self-loop with a null ``share`` that carries its existing columns forward.
    """
    state = state.selectExpr("id", "settled", "pending AS hop0")
    for hop in range(HOPS_PER_ITERATION):
        passthrough_exprs = (
            f"sum(IF(share IS NULL, {name}, 0)) AS {name}" for name in state.columns[1:]
        )
        next_hop_expr = f"sum(nvl(share, 0) * hop{hop}) AS hop{hop + 1}"
        state = (
            edges.join(state.withColumnRenamed("id", "src"), "src")
            .groupBy(col("dst").alias("id"))
            .agg(*map(expr, [*passthrough_exprs, next_hop_expr]))
        )
    return state


def _residual_reduction_sql(hop: int) -> str:
    """Return SQL for the reduction in the residual from adding this hop to the solution."""
    return f"(hop{hop} - hop{hop + 1})"


def _weighted_sum_sql(weights: np.ndarray, terms: list[str]) -> str:
    weighted_terms = zip(weights.tolist(), terms)
    return " + ".join(
        f"double('{weight!r}') * {term}" for weight, term in weighted_terms
    )


def _gram_matrix_entries() -> Column:
    """Return the upper triangle of the Gram matrix of the residual reductions and the residual."""
    terms = [*map(_residual_reduction_sql, range(HOPS_PER_ITERATION)), "hop0"]
    inner_products = (
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(len(terms)))
    )
    return expr(f"array({', '.join(inner_products)})")


def _solve_hop_weights(upper_triangle: list[float]) -> np.ndarray:
    gram = np.zeros((HOPS_PER_ITERATION + 1, HOPS_PER_ITERATION + 1))
    gram[np.triu_indices(HOPS_PER_ITERATION + 1)] = upper_triangle
    gram += np.triu(gram, 1).T
    scale = np.sqrt(np.diag(gram)[:-1]).clip(np.finfo(float).tiny ** 0.25)
    scaled_gram = gram[:-1, :-1] / np.outer(scale, scale)
    return np.linalg.lstsq(scaled_gram, gram[:-1, -1] / scale, rcond=1e-14)[0] / scale


def _apply_hop_weights(hops: DataFrame, weights: np.ndarray) -> DataFrame:
    return hops.selectExpr(
        "id",
        f"settled + {_weighted_sum_sql(weights, [f'hop{hop}' for hop in range(HOPS_PER_ITERATION)])} AS settled",
        f"hop0 - ({_weighted_sum_sql(weights, [_residual_reduction_sql(hop) for hop in range(HOPS_PER_ITERATION)])}) AS pending",
    )


def _solve_node_scores(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's score as ``settled`` and its remaining residual as ``pending``.

    An iteration in which GMRES stalls falls back to fixed-point iteration, weighting every hop by 1.
    """
    state = nodes.selectExpr("id", "0D AS settled", "base AS pending")
    checkpoint = IterationCheckpoint()
    best_squared_norm = np.inf
    for iteration in count(1):
        hops, metrics = checkpoint.advance(
            _propagate_residuals(state, edges), products=_gram_matrix_entries()
        )
        state = _apply_hop_weights(
            hops, _solve_hop_weights([value or 0.0 for value in metrics["products"]])
        )
        max_residual_expr = expr("max(abs(pending) / greatest(abs(settled), 1))")
        max_relative_residual, squared_norm = state.agg(
            max_residual_expr, F.sum(col("pending") ** 2)
        ).first()
        if (max_relative_residual or 0) <= TOLERANCE:
            log.info("the flow converged after %d hops", iteration * HOPS_PER_ITERATION)
            return state
        if squared_norm <= STALL_THRESHOLD * best_squared_norm:
            best_squared_norm = squared_norm
        else:
            state = _apply_hop_weights(hops, np.ones(HOPS_PER_ITERATION))


def _compute_inflow(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, src, base, dst, 0D) AS (node, base)")
    nodes = endpoints.groupBy("node").agg(F.max("base").alias("base"))
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    for endpoint in ("src", "dst"):
        node_ids = nodes.select(col("node").alias(endpoint), "id")
        edges = (
            edges.join(node_ids, endpoint).withColumn(endpoint, col("id")).drop("id")
        )
    self_loops = nodes.selectExpr("id", "id", "double(NULL)")
    scores = _solve_node_scores(
        nodes, materialize(edges.select("src", "dst", "share").union(self_loops))
    )
    return nodes.join(scores, "id").selectExpr(
        "node", "settled + pending - base AS inflow"
    )


def compute_steady_state_inflow(edges: DataFrame) -> DataFrame:
    """Compute the ``inflow`` of each ``node``, where a node's score is ``base`` plus ``inflow``.

    Each edge passes a fraction ``share`` of the score of ``src`` to ``dst`` and holds the ``base``
    of ``src``. Shares must be positive, and flow must decay around every cycle in the graph.
    """
    return materialize_result(edges.sparkSession, lambda: _compute_inflow(edges))
