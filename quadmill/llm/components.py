"""Connected components of a graph with integer node ids. Each component is labelled with its smallest id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    size,
)

from quadmill.plans.joins import SkewedTable
from quadmill.plans.staging import IterationState

# Approximate maximum number of edges that a task buffers before contracting them.
MAX_BUFFERED_EDGES = 1 << 20


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest id in its component. Roots themselves have no row.

    Each iteration contracts the edges within each partition into stars, then applies pointer jumping, which halves path
    lengths. Edges are partitioned by their larger endpoint, so the root of a very large component is never a shuffle
    key. Every iteration is materialised in the shared folder.
    """
    pointers = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    state = IterationState()
    while True:
        stars = pointers.repartition("node").mapInArrow(
            _contract_partition, "node bigint, root bigint"
        )
        # A node has at most one root per contracted batch of edges.
        nodes, node_metrics = state.advance(
            stars.groupBy("node").agg(collect_set("root").alias("roots")),
            forks=count_if(size("roots") > 1),
        )
        next_hops = nodes.select(
            col("node").alias("root"), array_min("roots").alias("onward")
        )
        node_roots = SkewedTable(
            nodes.select("node", explode("roots").alias("root")), ["root"]
        )
        joined, jump_metrics = state.advance(
            node_roots.join(next_hops, "left", staged=True), jumps=count("onward")
        )
        pointers = joined.select("node", coalesce("onward", "root").alias("root"))
        if not node_metrics["forks"] and not jump_metrics["jumps"]:
            return pointers


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.array([batch["node"], batch["root"]], np.int64))
        edge_count += len(batch)
        if edge_count >= MAX_BUFFERED_EDGES:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Attach each edge's larger root to its smaller root and compress paths, until every component is a star."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids != ids[parents]
    return pa.record_batch(
        [ids[is_non_root], ids[parents][is_non_root]], ["node", "root"]
    )
