"""Group duplicates by finding the connected components of pairwise links."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.graphs.components import connected_components
from playmart.session import estimated_bytes

_BYTES_PER_TASK = 32 << 20
_LINKS_IN_MEMORY = 2_000_000


def find_duplicate_groups(*edge_dfs: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest id in its connected component.

    `edge_dfs` are materialized DataFrames with two id columns. Each task first contracts its edges
    into star graphs, so the distributed search needs few iterations.
    """
    edges_df = reduce(DataFrame.union, edge_dfs).toDF("node", "root")
    n_partitions = max(1, math.ceil(estimated_bytes(edges_df) / _BYTES_PER_TASK))
    return connected_components(
        edges_df.coalesce(n_partitions).mapInArrow(
            _contract_edges, "node long, root long"
        )
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return nodes, nodes[parent]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (column.to_numpy() for column in pa.concat_batches(buffer).columns)
        return pa.record_batch(
            list(local_connected_components(*endpoints)), names=["node", "root"]
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_IN_MEMORY:
            yield contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield contract_to_stars(buffer)
