"""Distributed connected components, with an iteration count logarithmic in the graph size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.tasks import ship_library
from rowferry.operators.skew import skew_aware_join
from rowferry.workspace import StagedDataFrame, stage

EDGE_SCHEMA = "node bigint, other bigint"


def connected_components(input_edges: DataFrame) -> StagedDataFrame:
    """Map each non-root `node` to its component's root (minimum node) as `other`. Edges use `EDGE_SCHEMA`.

    Alternates large-star and small-star steps, which link each node's larger and then smaller neighbours to
    the minimum of its neighbourhood. Both preserve connectivity, and each component converges to a star.
    """
    ship_library(input_edges.sparkSession)
    edges = stage(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges.rows):
        symmetric = edges.rows.union(edges.rows.select("other", "node"))
        large_star = _with_min_neighbour(
            symmetric.filter("other > node"), symmetric
        ).selectExpr("other AS node", "least AS other")
        canonical = stage(_canonicalize_edges(large_star)).rows
        small_star = _with_min_neighbour(canonical, canonical).selectExpr(
            "explode(array(node, other)) AS node", "least AS other"
        )
        edges = stage(_canonicalize_edges(small_star))
    return edges


def smallest_reachable(first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    """Reduce an in-memory edge list to one star per component, returned as an `EDGE_SCHEMA` batch."""
    nodes, endpoints = np.unique(
        np.array([first, second], np.int64), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "other": nodes[roots[leaves]]})


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger to smaller node, deduplicate them, and contract components within each batch."""

    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            smallest_reachable(batch["node"].to_numpy(), batch["other"].to_numpy())
            for batch in batches
        )

    oriented = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return oriented.distinct().mapInArrow(contract_batches, EDGE_SCHEMA)


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add a `least` column holding the minimum of each edge's `node` and that node's neighbours."""
    min_neighbours = neighbours.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("least")
    )
    return skew_aware_join(edges, stage(min_neighbours), ["node"], ["other"], "inner")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS leaf), struct(other AS node, false AS leaf)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(leaf) AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .count()
        == 0
    )
