"""Finds near-duplicate embeddings with E8 lattice hashing and verifies candidates by cosine similarity.

Identical vectors are deduplicated into one node. Each node is hashed to one cell per table, where it is a resident,
and probes the nearest neighbouring cells. Cell resolution is tuned on a bounded sample, and a cell's residents are
compared with each other and with the nodes that probe it. Cells of at most :data:`SMALL_CELL_SIZE` nodes are compared
pairwise.

Larger cells, which clusters of near-duplicates produce in every table, are merged into neighbourhoods and compared in
tiles (:mod:`funnelbook.llm.neighbourhoods`). By the triangle inequality, nodes within half the threshold angle of the
same leader form a clique, so their links are counted without enumerating the pairs.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.llm.arrays import (
    flat,
    lists_to_matrix,
    matrix_to_lists,
    parent_indices,
    rebatch_by_group,
)
from funnelbook.llm.corpus import repartition_by_keys, store
from funnelbook.llm.lattice import LatticeIndex
from funnelbook.llm.neighbourhoods import (
    BLOCK_ROWS,
    TILE_KEY,
    in_tiles,
    build_neighbourhoods,
    assign_node_ids,
    filter_colliding_entries,
    tile_pairs,
    propagate_component_min,
)

SMALL_CELL_SIZE = 64
MAX_SAMPLE_SIZE = 1_000

_VECTORS_PER_STEP = 32
_ROUNDING_TOLERANCE = 1e-9


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms after scaling by a power of two, which is exact and prevents overflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    scaled, norms = _scale_vectors(lists_to_matrix(vectors))
    return scaled / norms[:, None]


def _rebatch_by_dimension(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_rows`` rows and a single vector dimension."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions):
            group = batch.filter(dimensions == dimension)
            yield from (
                group[start : start + max_rows]
                for start in range(0, len(group), max_rows)
            )


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    @F.arrow_udf("double")
    def cosine(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        pairs = pa.record_batch(
            {
                "row": np.arange(len(left_vectors)),
                "vector": left_vectors,
                "other": right_vectors,
            }
        )
        similarities = np.empty(len(pairs))
        for batch in _rebatch_by_dimension([pairs], len(pairs)):
            (left, left_norms), (right, right_norms) = (
                _scale_vectors(lists_to_matrix(batch[name]))
                for name in ("vector", "other")
            )
            similarities[batch["row"].to_numpy()] = np.einsum(
                "ij,ij->i", left, right
            ) / (left_norms * right_norms)
        return pa.array(similarities)

    return cosine(left_col, right_col)


def fit_index(nodes: DataFrame, threshold: float) -> LatticeIndex:
    """Size an index from the vector count and the pairwise similarities of up to :data:`MAX_SAMPLE_SIZE` vectors."""
    sample = (
        nodes.orderBy(F.xxhash64("vector"))
        .limit(MAX_SAMPLE_SIZE)
        .select("vector")
        .toArrow()
        .combine_chunks()
    )
    normalized = [
        _normalize_vectors(batch["vector"])
        for batch in _rebatch_by_dimension(sample.to_batches(), MAX_SAMPLE_SIZE)
    ]
    similarities = [
        (vectors @ vectors.T)[np.triu_indices(len(vectors), 1)]
        for vectors in normalized
    ]
    return LatticeIndex.sized_for(
        nodes.count(), threshold, np.concatenate([[], *similarities])
    )


def _build_index_entries(nodes: DataFrame, index: LatticeIndex) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_hasher = cache(index.hasher)
        for batch in _rebatch_by_dimension(batches, _VECTORS_PER_STEP):
            unit_vectors = _normalize_vectors(batch["vector"])
            keys = get_hasher(unit_vectors.shape[1])(unit_vectors).reshape(
                len(unit_vectors), -1
            )
            yield pa.record_batch(
                {"node": batch["node"], "keys": matrix_to_lists(keys)}
            )

    hashed = store(
        repartition_by_keys(nodes["node", "vector"], "node").mapInArrow(
            hash_vectors, "node long, keys array<long>"
        )
    )
    entries = hashed.select("node", F.posexplode("keys").alias("place", "key"))
    return entries.select(
        "key", "node", (F.col("place") % (index.probes + 1) == 0).alias("resident")
    )


def _with_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``group``: the leader's id if the node is in the leader's clique, otherwise a unique negative id."""
    in_clique = (
        _cosine_similarity("vector", "leading")
        >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    group = F.when(in_clique, F.col("leader")).otherwise(-F.col("node") - 1)
    with_leader_vector = members.join(
        members.selectExpr("node AS leader", "vector AS leading"), "leader"
    )
    return store(
        with_leader_vector.select(
            "node", "hubs", "visits", "vector", "copies", group.alias("group")
        )
    )


class ComparisonPlan(NamedTuple):
    """Candidates from the index: neighbourhood ``members``, and ``pairs`` (a, b) from small cells."""

    members: DataFrame
    pairs: DataFrame


def plan_comparisons(
    nodes: DataFrame, index: LatticeIndex, threshold: float
) -> ComparisonPlan:
    """Index the (``node``, ``vector``, ``copies``) rows and return the candidates to compare."""
    collisions = store(filter_colliding_entries(_build_index_entries(nodes, index)))
    members = build_neighbourhoods(
        collisions.filter(F.col("size") > SMALL_CELL_SIZE)
    ).join(nodes["node", "vector", "copies"], "node")
    small_cells = collisions.filter(F.col("size") <= SMALL_CELL_SIZE)
    candidates = small_cells.join(
        small_cells.filter("resident").selectExpr("key", "node AS host"), "key"
    ).filter("node != host")
    pairs = candidates.selectExpr(
        "least(node, host) AS a", "greatest(node, host) AS b"
    ).distinct()
    return ComparisonPlan(_with_cliques(store(members), threshold), pairs)


def _verify_pairs(
    nodes: DataFrame, plan: ComparisonPlan, threshold: float
) -> DataFrame:
    """Verify the candidate pairs not covered by a clique or a tile, and return each link in both directions."""
    enriched = nodes["node", "vector", "copies"].join(
        plan.members.drop("vector", "copies"), "node", "left"
    )
    left, right = (
        enriched.selectExpr(f"node AS {side}", f"struct(*) AS at_{side}")
        for side in "ab"
    )
    is_counted_elsewhere = """at_a.group = at_b.group
        OR arrays_overlap(at_a.hubs, concat(at_b.hubs, at_b.visits)) OR arrays_overlap(at_a.visits, at_b.hubs)"""
    return (
        plan.pairs.join(left, "a")
        .join(right, "b")
        .filter(f"({is_counted_elsewhere}) IS NOT TRUE")
        .filter(_cosine_similarity("at_a.vector", "at_b.vector") >= threshold)
        .selectExpr(
            "stack(2, a, at_b.copies, b, b, at_a.copies, a) AS (node, links, reached)"
        )
    )


def _shares_earlier_hub(
    batch: pa.RecordBatch, rows: slice, columns: slice
) -> np.ndarray:
    """Return a mask of the tile's pairs that are also compared at a lower-numbered hub, where they are counted."""
    row_hubs = np.concatenate(
        [flat(batch[name][rows])[0] for name in ("hubs", "visits")]
    )
    earlier_hubs = np.unique(row_hubs[row_hubs < batch["hub"][rows.start].as_py()])

    def build_incidence(name: str, side: slice) -> np.ndarray:
        hubs, offsets = flat(batch[name][side])
        matrix = np.zeros((len(offsets) - 1, len(earlier_hubs)), np.float32)
        is_earlier = np.isin(hubs, earlier_hubs)
        matrix[
            parent_indices(offsets)[is_earlier],
            np.searchsorted(earlier_hubs, hubs[is_earlier]),
        ] = 1
        return matrix

    residents = build_incidence("hubs", columns).T
    probes = build_incidence("visits", columns).T
    return (
        build_incidence("hubs", rows) @ (residents + probes)
        + build_incidence("visits", rows) @ residents
        > 0
    )


def _min_connected_nodes(
    adjacency: np.ndarray, row_nodes: np.ndarray, column_nodes: np.ndarray
) -> list[np.ndarray]:
    """Return the minimum node id in the connected component of each row and column of an adjacency matrix."""
    while True:
        new_rows = np.minimum(
            row_nodes, np.where(adjacency, column_nodes, row_nodes[:, None]).min(axis=1)
        )
        new_columns = np.minimum(
            column_nodes,
            np.where(adjacency, new_rows[:, None], column_nodes).min(axis=0),
        )
        if np.array_equal(new_columns, column_nodes):
            return [new_rows, new_columns]
        row_nodes, column_nodes = new_rows, new_columns


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield one row per tile and linked node, with its link count and a node in the same connected component."""
    for batch, offsets in rebatch_by_group(batches, *TILE_KEY):
        node_ids, copies, vectors, edges = (
            batch["node"].to_numpy(),
            batch["copies"].to_numpy(),
            batch["vector"],
            [],
        )
        for rows, columns, is_candidate in tile_pairs(batch, offsets):
            (left, left_norms), (right, right_norms) = (
                _scale_vectors(lists_to_matrix(vectors[side]))
                for side in (rows, columns)
            )
            adjacency = is_candidate & (
                left @ right.T / np.outer(left_norms, right_norms) >= threshold
            )
            if adjacency.any():
                adjacency &= ~_shares_earlier_hub(batch, rows, columns)
                counts = np.concatenate(
                    [adjacency @ copies[columns], copies[rows] @ adjacency]
                )
                component_ids = np.concatenate(
                    _min_connected_nodes(adjacency, node_ids[rows], node_ids[columns])
                )
                edges.append(
                    np.stack(
                        [
                            np.concatenate([node_ids[rows], node_ids[columns]]),
                            counts,
                            component_ids,
                        ]
                    )[:, counts > 0]
                )
        if edges:
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["node", "links", "reached"]
            )


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    index: LatticeIndex | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every (``vec_id``, ``embedding``) row.

    Candidate pairs from the index are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if it equals ``vec_id``.
    Duplicate rows are linked to each other. ``component_id`` is null only if the component has no non-null id. Vectors
    that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different dimensions
    are never linked.

    Args:
        index: Defaults to the result of :func:`fit_index`, which has 99% recall for pairs exactly at the threshold.
        block_rows: Number of nodes on each side of a tile. Does not affect the result.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )
    digest = F.struct(
        F.xxhash64(vector).alias("low"), F.xxhash64(F.lit(1), vector).alias("high")
    )
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    valid_rows = embeddings.filter(is_valid).select(
        vec_id, vector.alias("vector"), digest.alias("digest")
    )
    by_vector = valid_rows.groupBy("digest", "vector")
    nodes = assign_node_ids(
        by_vector.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )

    plan = plan_comparisons(nodes, index or fit_index(nodes, threshold), threshold)
    members = plan.members
    tile_links = in_tiles(members, block_rows).mapInArrow(
        partial(_find_tile_edges, threshold=threshold),
        "node long, links long, reached long",
    )
    clique_sizes = store(
        members.filter("group >= 0").groupBy("group").agg(F.sum("copies").alias("rows"))
    )
    clique_links = members.join(clique_sizes, "group").selectExpr(
        "node", "rows - copies AS links", "group AS reached"
    )
    links = store(
        tile_links.union(clique_links).union(_verify_pairs(nodes, plan, threshold))
    )

    link_counts = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    link_counts = link_counts.selectExpr(
        "node", "digest", "first", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    components = valid_rows.join(
        propagate_component_min(link_counts, links["node", "reached"]), "digest"
    )
    invalid_rows = embeddings.filter(~is_valid).select(
        vec_id, F.lit(0), vec_id.alias("first")
    )
    result = (
        components["vec_id", "n_links", "first"]
        .union(invalid_rows)
        .withColumnRenamed("first", "component_id")
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
