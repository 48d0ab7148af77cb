"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.scratch import materialize
from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

EDGES_PER_SLICE = 500_000


def connected_components(
    edges: DataFrame, edges_per_slice: int = EDGES_PER_SLICE
) -> DataFrame:
    """Label each node that has an edge with the minimum node ID in its connected component.

    ``edges`` has three integer columns: ``graph``, which identifies independent graphs, and the
    endpoints ``node`` and ``other``. The result has ``graph``, ``node`` and ``component``.

    Edges are sorted and split into slices, and each slice is contracted independently. Nodes shared
    between slices link the local components into a much smaller graph, and the process repeats
    until no edges remain. Paths of any length take only a few iterations, and neither a giant
    component nor a high-degree node has to fit in a single task.
    """
    node_key = ["graph", "node"]
    edges = materialize(
        edges.select([F.col(name).cast("bigint") for name in (*node_key, "other")])
    )
    label_history = []
    while True:
        local_labels = materialize(
            edges.repartitionByRange(*edges.columns)
            .sortWithinPartitions(*node_key)
            .mapInArrow(
                lambda batches: map(
                    _contract_edges, _rebatch(batches, edges_per_slice)
                ),
                "graph bigint, node bigint, piece bigint",
            )
        )
        min_labels = local_labels.groupBy(*node_key).agg(
            F.min("piece").alias("component")
        )
        label_history.append(min_labels)
        links = local_labels.join(min_labels, node_key).filter(
            F.col("piece") != F.col("component")
        )
        symmetric_edges = F.stack(F.lit(2), "piece", "component", "component", "piece")
        edges = materialize(
            links.select("graph", symmetric_edges.alias("node", "other")).distinct()
        )
        if edges.isEmpty():
            break

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        label_mapping = labels.toDF("graph", "component", "merged_into")
        labels = previous_labels.join(
            label_mapping, ["graph", "component"], "left"
        ).select(*node_key, F.coalesce("merged_into", "component").alias("component"))
    return labels


def label_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. node_count - 1`` by component, given edges ``left[i]``-``right[i]``."""
    labels = np.arange(node_count)
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows; the last one may be shorter."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows > size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Label each node in a slice with the minimum node ID reachable within that slice."""
    graph, node, other = (column.to_numpy() for column in edges.columns)
    graphs, graph_index = np.unique(graph, return_inverse=True)
    ids, id_index = np.unique(np.concatenate([node, other]), return_inverse=True)
    codes, endpoints = np.unique(
        np.tile(graph_index, 2) * len(ids) + id_index, return_inverse=True
    )
    nodes = ids[codes % len(ids)]
    labels = label_components(len(codes), *np.split(endpoints, 2))
    return pa.record_batch(
        {"graph": graphs[codes // len(ids)], "node": nodes, "piece": nodes[labels]}
    )
