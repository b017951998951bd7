"""Distributed connected components for the near-duplicate operators.

Each iteration links every node to its smallest neighbor, applies pointer jumping and rewires the remaining
edges to the parents (Liu and Tarjan, 2019). The edge count never grows, and the iteration count is
polylogarithmic. Each iteration is materialized to shared storage to limit recomputation after executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkmon.llm.rows import skew_aware_lookup
from sparkmon.operators.grouping import extend, summarize
from sparkmon.session import materialize, materialize_with_metrics


def find_local_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory (2, n) edge array and the smallest node reachable from each."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = find_local_roots(
            np.stack([endpoint.to_numpy() for endpoint in batch.columns])
        )
        yield pa.record_batch(
            {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
        )


def _materialize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = (
        raw_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    return materialize(edges.mapInArrow(_contract_batches, "high long, low long"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the 64-bit edge list (``a``, ``b``) to ``root``, the smallest node in its component."""
    while True:
        contracted = _materialize_edges(edges)
        endpoints = contracted.selectExpr("explode(array(high, low)) AS node", "low")
        nodes, metrics = materialize_with_metrics(
            summarize(endpoints, ["node"], parent="min(low)", degree="count(*)"),
            n_nodes="count(*)",
            n_unsettled="count_if(parent < node AND degree > 1)",
        )
        if not metrics["n_unsettled"]:
            return nodes.selectExpr("node", "parent AS root")
        for endpoint in ("high", "low"):
            parents = nodes.toDF(endpoint, f"{endpoint}_parent", "degree")
            contracted = skew_aware_lookup(
                contracted, parents, [endpoint], "degree", metrics["n_nodes"]
            ).drop("degree")
        edges = contracted.selectExpr(
            "IF(low = high_parent, high, high_parent) AS a", "low_parent AS b"
        )


def with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add an ``is_linked`` flag and the component ``root`` to a DataFrame with one row per ``node``."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return extend(joined, is_linked="root IS NOT NULL", root="coalesce(root, node)")


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``first_id`` with ``component_id``, the minimum ``first_id`` in its component."""
    node_roots = materialize(with_roots(nodes, edges))
    components = summarize(
        node_roots.filter("is_linked"),
        ["root"],
        component_id="min(first_id)",
        n_nodes="count(*)",
    )
    labeled = extend(
        skew_aware_lookup(node_roots, components, ["root"], "n_nodes"),
        component_id="coalesce(component_id, first_id)",
    )
    return labeled.drop("root", "is_linked", "first_id", "n_nodes")
