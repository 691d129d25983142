"""Connected components by iterative local contraction.

In each iteration, every task finds the components of its edge partition, and each node is merged into the lowest-hash
node that any task connected it to. Reseeding the hash reduces the node count by a constant factor per iteration,
regardless of graph topology (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018). Partitions are balanced by edge count, so even a node with a third of the edges causes no skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.operators.joins import join_dimensions
from funnelbook.sources.workspace import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every non-isolated node. Each component is identified by one of its nodes.

    Args:
        edges: Two columns of the same type. Direction, duplicates, self-loops and edges with a null are ignored.
    """
    return _contract(edges.toDF("a", "b"), edges_per_task, seed=0)


def _contract(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    local_components = (
        edges.repartitionByRange(num_partitions, "a", "b")
        .select("a", "b", F.xxhash64(F.lit(seed), "a"), F.xxhash64(F.lit(seed), "b"))
        .mapInArrow(_find_local_components, edges.toDF("node", "component").schema)
    )
    if num_partitions == 1:
        return materialize(local_components)

    min_hash_node = F.min_by("component", F.xxhash64(F.lit(seed), "component"))
    mapping = materialize(
        local_components.groupBy("node").agg(min_hash_node.alias("merged_into"))
    )
    relabeled = join_dimensions(
        edges,
        {"a": mapping.toDF("a", "new_a"), "b": mapping.toDF("b", "new_b")},
        spread_by=["a", "b"],
    )
    components = _contract(
        relabeled.selectExpr("new_a AS a", "new_b AS b"), edges_per_task, seed + 1
    )
    resolved = join_dimensions(
        mapping,
        {"merged_into": components.toDF("merged_into", "component")},
        spread_by=["node"],
    )
    return materialize(
        resolved.select(
            "node", F.coalesce("component", "merged_into").alias("component")
        )
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node reachable through this partition's edges."""
    batches = list(batches)
    if not batches:
        return
    a, b, hash_a, hash_b = pa.Table.from_batches(batches).columns
    endpoints = pa.concat_arrays([*a.chunks, *b.chunks]).dictionary_encode()
    indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[indices] = np.concatenate([hash_a.to_numpy(), hash_b.to_numpy()])
    hash_order = np.argsort(hashes, kind="stable")
    left, right = np.split(np.argsort(hash_order)[indices], 2)

    root = np.arange(len(hash_order))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]

    nodes = endpoints.dictionary.take(hash_order)
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
