"""Connected components by iterative graph contraction.

Propagating labels one hop per Spark job would take hundreds of jobs. Instead, each task runs
union-find on bounded batches of its edges, and a shuffle then links the roots assigned to the same
node in different batches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from forecourt.operators.groups import join_group_summary
from forecourt.scratch import materialize, materialize_result
from forecourt.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_EDGES_IN_MEMORY = 500_000


def _compute_local_roots(edges: pd.DataFrame, pass_no: int) -> pd.DataFrame:
    """Map each node to its component's root in ``edges``, using a new random order each pass."""
    endpoint_codes, nodes = pd.factorize(np.concatenate([edges["src"], edges["dst"]]))
    order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(pass_no))
    )
    src, dst = np.split(np.argsort(order)[endpoint_codes], 2)
    nodes, root = nodes[order], np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})


def _find_roots(pass_no: int, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer = []
    for frame in frames:
        buffer.append(frame)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield _compute_local_roots(pd.concat(buffer), pass_no)
            buffer = []
    if buffer:
        yield _compute_local_roots(pd.concat(buffer), pass_no)


def _contract_graph(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["src"].dataType.simpleString()
    labels_by_pass = []
    for pass_no in count():
        symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        partitioned_edges = symmetric_edges.hint(
            "rebalance", "src"
        ).sortWithinPartitions("src")
        find_roots = partial(_find_roots, pass_no)
        roots = materialize(
            partitioned_edges.mapInPandas(
                find_roots, f"node {node_type}, root {node_type}"
            )
        )
        labels_by_pass.append(
            roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        observation = Observation()
        edges = materialize(
            join_group_summary(roots, labels_by_pass[-1], ["node"])
            .where(col("root") != col("component"))
            .select(col("root").alias("src"), col("component").alias("dst"))
            .observe(observation, F.count("*").alias("edges"))
        )
        if not observation.get["edges"]:
            break
    labels = labels_by_pass.pop()
    for previous_labels in reversed(labels_by_pass):
        merged = join_group_summary(
            previous_labels, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``src``-``dst`` edge list with its ``component``.

    Node ids are strings or integers, and each component is identified by an arbitrary member node.
    Roots are chosen at random, so even a long path shrinks by a constant factor per pass.
    """
    return materialize_result(edges.sparkSession, partial(_contract_graph, edges))
