"""Least squares on graphs: fit one potential per node so that their differences match the observed edge differences.

The normal equations form a graph Laplacian system, solved by conjugate gradients with a Jacobi (degree) preconditioner.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.graphs import local_connected_components

# The solver stops when the sum of squared residuals, each divided by its node's degree, falls below this.
_CONVERGENCE_TOLERANCE = 1e-26


def fit_potentials(edges: DataFrame, origin: str) -> DataFrame:
    """Return the ``potential`` and ``degree`` of each ``node`` connected to ``origin``, whose potential is fixed at 0.

    ``edges`` has a ``source``, a ``target`` and their observed ``difference`` (target minus source) for any number
    of independent graphs, identified by the integer ``graph``. Each graph is solved in one task, so this suits many
    graphs of limited size, such as one per day with one edge per listed pair regardless of its number of quotes.
    """
    schema = "graph bigint, node string, potential double, degree bigint"
    return edges.groupBy("graph").applyInArrow(
        lambda graph: _fit_graph(graph, origin), schema
    )


def _fit_graph(edges: pa.Table, origin: str) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        np.r_[edges["source"].to_numpy(), edges["target"].to_numpy()],
        return_inverse=True,
    )
    sources, targets = np.split(endpoint_indices, 2)
    roots = local_connected_components(len(nodes), sources, targets)
    is_connected = np.isin(roots, roots[nodes == origin])
    free_mask = is_connected & (nodes != origin)
    degree = np.bincount(np.concatenate([sources, targets]))

    def net_inflow(edge_values: np.ndarray) -> np.ndarray:
        return free_mask * (
            np.bincount(targets, edge_values, len(nodes))
            - np.bincount(sources, edge_values, len(nodes))
        )

    potential = np.zeros(len(nodes))
    residual = net_inflow(edges["difference"].to_numpy())
    direction = residual / degree
    while (error := residual @ (residual / degree)) > _CONVERGENCE_TOLERANCE:
        laplacian_product = net_inflow(direction[targets] - direction[sources])
        step = error / (direction @ laplacian_product)
        potential = potential + step * direction
        residual = residual - step * laplacian_product
        direction = (
            residual / degree + residual @ (residual / degree) / error * direction
        )

    graph_ids = np.full(len(nodes), edges["graph"][0].as_py())
    return pa.table(
        {"graph": graph_ids, "node": nodes, "potential": potential, "degree": degree}
    ).filter(is_connected)
