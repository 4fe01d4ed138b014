"""Connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import materialize_with_count, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Each iteration makes every node's smallest neighbour its
    parent, halves the resulting paths and redirects the other edges to ancestors, following Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components" (2019). Adjacency lists are never collected, so nodes of
    any degree are safe.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    current_edges, num_edges = materialize_with_count(
        oriented_edges.filter("node != root")
    )
    num_changed = num_edges
    while num_changed:
        current_edges, metrics = materialize_with_metrics(
            _compress_paths(current_edges, num_edges),
            size=F.count("*"),
            moved=F.count_if("moved"),
        )
        current_edges = current_edges.drop("moved")
        num_edges = metrics["size"]
        num_changed = metrics["moved"]
    return current_edges


def local_connected_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node ``0 .. num_nodes - 1`` of an in-memory graph with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _compress_paths(edges: DataFrame, num_edges: int) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    edges = lookup_join(edges, parents, ["node"], lookup_rows=num_edges, fine_keys=True)
    edges = lookup_join(
        edges,
        parents.toDF("root", "above"),
        ["root"],
        "left",
        lookup_rows=num_edges,
        fine_keys=True,
    )
    endpoints = F.expr("if(root = parent, node, parent)"), F.coalesce("above", "root")
    compressed = edges.select(
        F.greatest(*endpoints).alias("node"),
        F.least(*endpoints).alias("root"),
        F.expr("root != parent or above is not null as moved"),
    )
    return (
        compressed.filter("node != root")
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
