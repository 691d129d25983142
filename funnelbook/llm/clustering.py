"""K-means clustering (Lloyd's algorithm) of embeddings, using exact integer math on dictionary-encoded subvectors.

The vectors are encoded once into bounded-size pages (:mod:`funnelbook.llm.subvectors`), which are materialized. Each
iteration scans the pages once and shuffles only a partial sum per page and cluster, so a dominant cluster causes no
task skew. The driver holds only the centroids. The result is independent of partitioning.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.llm.arrays import lists_to_matrix, matrix_to_lists
from funnelbook.llm.corpus import store
from funnelbook.llm.grid import quantize_embeddings
from funnelbook.llm.subvectors import MAX_PAGE_ROWS, PAGE_SCHEMA, Page

PAGE_COMPONENTS = 2**22

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


class ClusteringResult(NamedTuple):
    """The result of :func:`cluster_embeddings`.

    Attributes:
        members: One row per vector, with ``vec_id``, ``cluster`` and the squared ``distance`` to its centroid.
        clusters: One row per centroid, with ``cluster``, ``centroid``, ``size``, and the sum of squared distances per
            cluster (``cluster_inertia``) and overall (``inertia``). The sums are decimals to avoid overflow.
    """

    members: DataFrame
    clusters: DataFrame


def encode_pages(
    points_df: DataFrame, rows_per_page: int, block_dimensions: int
) -> DataFrame:
    """Encode each partition's ``vec_id`` and fixed-length ``point`` rows into pages of at most ``rows_per_page``."""

    def encode_page(table: pa.Table) -> pa.RecordBatch:
        ids, vectors = (table[name].combine_chunks() for name in ("vec_id", "point"))
        return Page.encode(ids, lists_to_matrix(vectors), block_dimensions).to_arrow()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            while len(table) >= rows_per_page:
                yield encode_page(table[:rows_per_page])
                table = table[rows_per_page:]
            pending_batches = [chunk for chunk in table.to_batches() if len(chunk)]
        if pending_batches:
            yield encode_page(pa.Table.from_batches(pending_batches))

    return points_df.mapInArrow(encode_partition, PAGE_SCHEMA)


def _rows_per_page(dimensions: int, page_components: int) -> int:
    return min(max(page_components // dimensions, 1), MAX_PAGE_ROWS)


def _collect_centroids(clusters: DataFrame) -> np.ndarray:
    """Collect and validate the centroids, one per row, from a table like :attr:`ClusteringResult.clusters`."""
    table = (
        clusters.select("cluster", F.col("centroid").cast("array<long>"))
        .toArrow()
        .sort_by("cluster")
    )
    cluster_ids = table["cluster"].to_pylist()
    centroids = table["centroid"].combine_chunks()
    if not cluster_ids or cluster_ids != list(range(len(cluster_ids))):
        raise ValueError(
            "the clusters must be numbered from 0, without gaps or repeats"
        )
    lengths = set(centroids.value_lengths().to_pylist())
    if len(lengths) > 1 or not all(lengths) or centroids.flatten().null_count:
        raise ValueError(
            "the centroids must be of one length, and none may be null, be empty or hold a null"
        )
    return lists_to_matrix(centroids)


def _init_centroids(
    points_df: DataFrame, clusters: int, dimensions: int, seed: int
) -> np.ndarray:
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = (
        points_df.withColumn("draw", id_hash)
        .orderBy(F.asc_nulls_last("draw"), "point")
        .limit(clusters)
        .collect()
    )
    return np.array([row.point for row in sample], np.int64).reshape(-1, dimensions)


def _update_centroids(pages_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration, updating the centroid of each non-empty cluster to the floored mean of its vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in Page.read(batches):
            cluster_ids, sizes, sums = page.totals(page.nearest(centroids)[0])
            yield pa.record_batch(
                {"cluster": cluster_ids, "size": sizes, "sums": matrix_to_lists(sums)}
            )

    means = (
        pages_df.mapInArrow(
            compute_partial_sums, "cluster int, size long, sums array<long>"
        )
        .select("cluster", "size", F.posexplode("sums").alias("dimension", "total"))
        .groupBy("cluster", "dimension")
        .agg(
            F.sum("size").alias("size"),
            F.sum(F.col("total").cast(_EXACT_DECIMAL_TYPE)).alias("total"),
        )
        .selectExpr(
            "cluster", "dimension", "(total - pmod(total, size)) div size AS mean"
        )
        .toArrow()
    )
    new_centroids = centroids.copy()
    new_centroids[means["cluster"].to_numpy(), means["dimension"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return new_centroids


def _assign_members(pages_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in Page.read(batches):
            yield pa.record_batch(
                [page.ids, *page.nearest(centroids)], ["vec_id", "cluster", "distance"]
            )

    return pages_df.mapInArrow(
        assign_batches, "vec_id long, cluster int, distance long"
    )


def _summarise_clusters(members_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": matrix_to_lists(centroids),
        }
    )
    stats_df = members_df.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.sum(F.col("distance").cast(_EXACT_DECIMAL_TYPE)).alias("cluster_inertia"),
    )
    summary_df = (
        members_df.sparkSession.createDataFrame(table)
        .join(F.broadcast(stats_df), "cluster", "left")
        .fillna(0)
    )
    return summary_df.withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy())
    )


def cluster_embeddings(
    embeddings_df: DataFrame,
    dimensions: int,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    block_dimensions: int = 2,
    page_components: int = PAGE_COMPONENTS,
    start: DataFrame | None = None,
) -> ClusteringResult:
    """Run k-means on rows of ``vec_id`` and ``embedding``, quantizing each component x to floor(``scale`` * x).

    The initial centroids are the vectors with the lowest SHA-256 of '<seed>:<vec_id>', in that order. Duplicate ids are
    ordered by vector and null ids sort last. With fewer vectors than ``clusters``, there is one centroid per vector.
    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and updates the
    centroids of non-empty clusters. A final assignment pass follows the last iteration.

    A vector is dropped if it is null, does not have exactly ``dimensions`` components, or has a null or non-finite
    component. Duplicate rows are all counted and returned. If there are no vectors, both tables are empty. A vector
    whose quantized norm exceeds 2^30 fails the job, since its distances could overflow 64 bits.

    Args:
        block_dimensions: The number of dimensions per subvector. Does not affect the result.
        page_components: The number of components a task encodes at a time, which bounds its memory usage. Does not
            affect the result.
        start: The ``clusters`` table of a previous run with the same ``scale``, used as a warm start. Cluster ids are
            preserved, and the ``clusters`` and ``seed`` arguments are ignored.
    """
    if min(dimensions, clusters, block_dimensions) < 1:
        raise ValueError("dimensions, clusters and block_dimensions must be at least 1")
    points_df = quantize_embeddings(
        embeddings_df.filter(F.size("embedding") == dimensions), scale
    )
    centroids = (
        _init_centroids(points_df, clusters, dimensions, seed)
        if start is None
        else _collect_centroids(start)
    )
    if centroids.shape[1] != dimensions:
        raise ValueError(
            f"the centroids to start from have {centroids.shape[1]} dimensions, not {dimensions}"
        )
    pages_df = store(
        encode_pages(
            points_df, _rows_per_page(dimensions, page_components), block_dimensions
        )
    )
    for _ in range(rounds):
        previous_centroids = centroids
        centroids = _update_centroids(pages_df, centroids)
        if np.array_equal(previous_centroids, centroids):
            break
    members_df = store(_assign_members(pages_df, centroids))
    return ClusteringResult(members_df, _summarise_clusters(members_df, centroids))


def assign_clusters(
    embeddings_df: DataFrame,
    clusters: DataFrame,
    scale: int = 64,
    block_dimensions: int = 2,
) -> DataFrame:
    """Return :attr:`ClusteringResult.members` for new rows, using ``clusters`` from a run with the same ``scale``.

    This is a single pass with no shuffle or materialization, so ``embeddings_df`` may be a streaming DataFrame. Invalid
    vectors, duplicate rows and ties are handled as in :func:`cluster_embeddings`. Empty input produces empty output.

    Raises:
        ValueError: If there are no clusters, the cluster ids are not contiguous, or a centroid is incomplete.
    """
    centroids = _collect_centroids(clusters)
    dimensions = centroids.shape[1]
    points_df = quantize_embeddings(
        embeddings_df.filter(F.size("embedding") == dimensions), scale
    )
    return _assign_members(
        encode_pages(
            points_df, _rows_per_page(dimensions, PAGE_COMPONENTS), block_dimensions
        ),
        centroids,
    )
