"""Connected components by repeated local contraction.

Each task runs union-find on its own partition of the edges. Nodes that appear in several
partitions connect those local components, forming a smaller graph that is processed recursively.
The number of edges per task is bounded regardless of component size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.execution import register_pickle_by_value
from tremorlake.storage.scratch import materialize

EDGES_PER_TASK = 250_000

register_pickle_by_value(__name__)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected ``component``.

    The edges (``source``, ``target``) are range-partitioned by node, so the fewest passes are
    needed when adjacent nodes sort close together. A long chain of consecutive nodes contracts in
    a single pass.
    """
    edges = materialize(edges.select("source", "target"))
    node_type = edges.schema["source"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    edge_count = edges.count()
    if edge_count <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(_label_partition_components, schema)
        )
    labels = materialize(
        edges.union(edges.select("target", "source"))
        .repartitionByRange(
            math.ceil(2 * edge_count / edges_per_task), "source", "target"
        )
        .mapInArrow(_label_partition_components, schema)
    )
    min_labels = materialize(
        labels.groupBy("node").agg(F.min("component").alias("target"))
    )
    label_edges = (
        labels.withColumnRenamed("component", "source")
        .join(min_labels, "node")
        .drop("node")
    )
    merged = connected_components(
        label_edges.filter("source != target").distinct(), edges_per_task
    )
    return materialize(
        min_labels.join(
            merged.withColumnRenamed("node", "target"), "target", "left"
        ).selectExpr("node", "coalesce(component, target) AS component")
    )


def union_find(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` (shape ``(2, n)``) into ``roots`` and return each node's updated root.

    A root is the smallest node in its component. Trees are attached to smaller roots and
    path-compressed until no edge connects two different trees.
    """
    edges = roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    return roots


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the connected components of a single partition's edges."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
    ).sort()
    indexed_edges = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    roots = union_find(np.arange(len(nodes)), indexed_edges)
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
