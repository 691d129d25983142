import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelbook.llm.clustering import assign_clusters, cluster_embeddings, encode_pages
from funnelbook.llm.queries import embedding_clusters
from funnelbook.llm.subvectors import MAX_PAGE_ROWS, Page
from tests.llm.support import make_embeddings, run_as_stream
from tests.support import collect_sorted_rows


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def brute_force_clusters(
    rows: list[tuple], num_clusters: int, iterations: int
) -> tuple[list[tuple], list[list[int]]]:
    """Run k-means with Python integers. Return (vec_id, cluster, distance) for each row, and the centroids."""
    points = [
        (vec_id, [math.floor(64 * value) for value in vector])
        for vec_id, vector in rows
    ]
    hash_ordered = sorted(
        points, key=lambda row: (row[0] is None, digest(f"1:{row[0]}"), row[1])
    )
    centroids = [point for _, point in hash_ordered[:num_clusters]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(iterations):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids


@pytest.mark.parametrize("block_dimensions", [1, 2, 3, 9])
def test_page_round_trip_is_lossless_and_distances_are_exact(block_dimensions):
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 3, (5_000, 7)) * 10**8 + 1
    centroids = rng.integers(-3, 3, (70, 7)) * 10**8
    [page] = Page.read(
        [Page.encode(pa.array(range(5_000)), points, block_dimensions).to_arrow()]
    )
    assert (
        np.hstack([dictionary[codes] for dictionary, codes in page.blocks]) == points
    ).all()
    assert all(
        len(np.unique(dictionary, axis=0)) == len(dictionary)
        for dictionary, _ in page.blocks
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    clusters, min_distances = page.nearest(centroids)
    assert (clusters == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_full_page_of_distinct_subvectors_does_not_overflow_codes(spark):
    points = spark.range(0, MAX_PAGE_ROWS + 5, numPartitions=1).selectExpr(
        "id AS vec_id", "array(id, 7L) AS point"
    )
    pages = list(
        Page.read(encode_pages(points, MAX_PAGE_ROWS, 1).toArrow().to_batches())
    )
    assert [[len(dictionary) for dictionary, _ in page.blocks] for page in pages] == [
        [MAX_PAGE_ROWS, 1],
        [5, 1],
    ]
    dictionary, codes = pages[0].blocks[0]
    assert dictionary[codes].ravel().tolist() == pages[0].ids.to_pylist()


def test_rejects_points_whose_distances_would_overflow():
    with pytest.raises(OverflowError):
        Page.encode(pa.array([1]), np.array([[2**31, 0]]), 2)


def test_sample_embeddings_match_brute_force(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.01/embeddings.parquet").to_pydict()
    members, centroids = brute_force_clusters(
        list(zip(table["vec_id"], table["embedding"])), 16, 3
    )
    inertia = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(16)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    expected = sorted(
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in members
    )
    assert (
        collect_sorted_rows(embedding_clusters(spark, str(data_dir / "sf0.01")))
        == expected
    )


@pytest.mark.parametrize(
    ("partitions", "block_dimensions", "page_components"), [(1, 2, 10**6), (5, 3, 35)]
)
def test_handles_ties_duplicates_and_invalid_rows_across_page_layouts(
    spark, partitions, block_dimensions, page_components
):
    vectors = (np.random.default_rng(1).integers(-2, 2, (200, 5)) / 64).tolist() + [
        [-0.001] * 5
    ] * 100
    rows = [*enumerate(vectors), (None, vectors[0]), (3, vectors[3]), (3, vectors[4])]
    invalid = [
        None,
        [],
        [0.0] * 4,
        [0.0] * 10_000,
        *([value, *[0.0] * 4] for value in (None, math.nan, -math.inf)),
    ]
    df = make_embeddings(spark, [*rows, *enumerate(invalid, 1_000)]).repartition(
        partitions
    )
    result = cluster_embeddings(
        df, 5, 40, 2, block_dimensions=block_dimensions, page_components=page_components
    )

    members, centroids = brute_force_clusters(rows, 40, 2)
    assert sorted(collect_sorted_rows(result.members), key=str) == sorted(
        members, key=str
    )
    sizes = [sum(label == cluster for _, label, _ in members) for cluster in range(40)]
    assert 0 in sizes
    assert collect_sorted_rows(result.clusters, "cluster", "centroid", "size") == list(
        zip(range(40), centroids, sizes)
    )


def test_negative_mean_is_rounded_down(spark):
    result = cluster_embeddings(
        make_embeddings(spark, [(1, [-1.0]), (2, [-2.0])]), 1, clusters=1, scale=1
    )
    assert collect_sorted_rows(result.clusters) == [(0, [-2], 2, 1, 1)]


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark):
    result = cluster_embeddings(
        make_embeddings(spark, [(None, [1.0, 1.0]), (5, [0.0, 0.0])]), 2
    )
    assert (
        collect_sorted_rows(result.members) == [(None, 1, 0), (5, 0, 0)]
        and result.clusters.count() == 2
    )
    assert [
        df.collect() for df in cluster_embeddings(make_embeddings(spark, []), 2)
    ] == [[], []]


def test_resumes_from_saved_centroids_and_assigns_streaming_rows(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(200, 3)).tolist()))
    df = make_embeddings(
        spark, [*rows, *enumerate([None, [], [1.0] * 10_000, [1.0, None, 1.0]], 200)]
    ).coalesce(2)
    cluster_embeddings(df, 3, clusters=5, rounds=1).clusters.write.parquet(
        str(tmp_path / "clusters")
    )
    resumed = cluster_embeddings(
        df, 3, rounds=1, start=spark.read.parquet(str(tmp_path / "clusters"))
    )
    members, _ = brute_force_clusters(rows, 5, 2)
    assert (
        collect_sorted_rows(resumed.members)
        == members
        != brute_force_clusters(rows, 5, 1)[0]
    )

    assigned = run_as_stream(
        df.union(df), lambda stream: assign_clusters(stream, resumed.clusters), tmp_path
    )
    assert collect_sorted_rows(assigned) == sorted(members * 2)
    assert assign_clusters(make_embeddings(spark, []), resumed.clusters).collect() == []


@pytest.mark.parametrize(
    "listed",
    [
        [],
        [(1, [0])],
        [(0, [0]), (0, [1])],
        [(0, [0]), (1, [0, 0])],
        [(0, None)],
        [(0, [None])],
        [(0, [0, 0])],
    ],
)
def test_rejects_invalid_initial_centroids(spark, listed):
    schema = pa.schema({"cluster": pa.int32(), "centroid": pa.list_(pa.int64())})
    centroids = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in listed], schema)
    )
    with pytest.raises(ValueError, match="^the c"):
        cluster_embeddings(make_embeddings(spark, [(1, [0.0])]), 1, start=centroids)
