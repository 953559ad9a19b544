"""Connected components of a graph whose nodes are 16-byte fingerprints.

The algorithm alternates two steps, following Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Each partition contracts its nodes' edges to stars, then pointer jumping replaces
each edge's smaller endpoint with that endpoint's smallest neighbour. No task ever holds all the
edges of a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64

from housemill.llm.arrays import to_binary_column, to_fixed_bytes
from housemill.operators.joins import salted_lookup_join
from housemill.runtime import stage

_NODE_BYTES = 16
_HUB_SALT_BUCKETS = 24
_EDGE_SCHEMA = "node binary, root binary"


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to the minimum of its local component."""
    endpoints = [
        np.stack([to_fixed_bytes(column, _NODE_BYTES) for column in batch.columns])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    yield pa.record_batch(
        {
            "node": to_binary_column(nodes[leaves]),
            "root": to_binary_column(nodes[parent[leaves]]),
        }
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root is also a leaf."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) (node, as_leaf, as_root)"
    )
    role_counts = roles.groupBy("node").agg(expr("sum(as_leaf) + max(as_root) roles"))
    return not role_counts.filter("roles > 1").count()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's smallest node.

    Root nodes have no row of their own.
    """
    # A high-degree node emits an edge from every partition. Salt the key to partially contract
    # these edges before they are shuffled to a single partition.
    salt = pmod(xxhash64("root"), lit(_HUB_SALT_BUCKETS))
    edges = (
        input_edges.mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
        .repartition("node", salt)
        .mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
    )
    while True:
        edges = stage(
            edges.repartition("node").mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        with_grandparents = salted_lookup_join(edges, parents, ["root"], ["node"])
        edges = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
