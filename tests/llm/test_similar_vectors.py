import math

import numpy as np
import pytest

from funnelbook.llm.lattice import ROOTS, LatticeIndex, nearest_e8_point
from funnelbook.llm.neighbourhoods import BLOCK_ROWS, TILE_KEY, in_tiles
from funnelbook.llm.similar_vectors import (
    plan_comparisons,
    find_similar_vectors,
    fit_index,
)
from tests.llm.support import make_embeddings, brute_force_components
from tests.support import collect_sorted_rows


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosines(
    vectors: np.ndarray, cosines: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return unit vectors with exactly the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2_000, 8))
    nearest = nearest_e8_point(points)
    assert len(ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize(
    ("size", "threshold"), [(1_000, 0.95), (10**9, 0.95), (1_000, 0.9)]
)
def test_probing_finds_pairs_at_threshold_and_skips_unrelated_pairs(size, threshold):
    rng = np.random.default_rng(1)
    index = LatticeIndex.sized_for(size, threshold)
    vectors = normalize(rng.normal(size=(400, 64)))
    cells = index.cells(vectors)
    neighbour_cells = index.cells(rotate_to_cosines(vectors, threshold, rng))
    collisions = (cells == neighbour_cells[:, :, :1]) | (
        neighbour_cells == cells[:, :, :1]
    )
    assert (
        collisions.any(axis=(1, 2)).mean()
        >= 0.97
        > collisions[:, :, 0].any(axis=1).mean()
    )
    assert not (cells == np.roll(neighbour_cells, 1, axis=0)[:, :, :1]).any()


def test_links_and_components_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(300, 64)))
    cluster = rotate_to_cosines(
        np.repeat(base[:1], 150, axis=0), rng.uniform(0.94, 1, (150, 1)), rng
    )
    arc = np.array(
        [
            math.cos(0.11 * step) * base[1] + math.sin(0.11 * step) * base[2]
            for step in range(1, 14)
        ]
    )
    above = rotate_to_cosines(base[100:200], 0.9501, rng)
    below = rotate_to_cosines(base[200:], 0.9499, rng)
    vectors = np.concatenate(
        [base, above, below, cluster, cluster[:20], 3 * cluster[:5], arc]
    )
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    component_ids = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]

    actual = collect_sorted_rows(
        find_similar_vectors(
            make_embeddings(spark, enumerate(vectors.tolist())), block_rows=16
        )
    )
    mismatches = [
        row
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ]
    borderline_ids = {*range(100, 200), *range(300, 400)}
    assert all(
        row[0] in borderline_ids and row[1:] == (0, row[0], True) for row in mismatches
    )
    assert len(mismatches) <= 0.05 * len(borderline_ids)


def make_anisotropic_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    """Return independent unit vectors with a mean pairwise cosine similarity of 0.75."""
    return rotate_to_cosines(
        np.repeat(normalize(np.ones((1, 64))), count, axis=0), math.sqrt(0.75), rng
    )


def test_anisotropic_vectors_produce_few_candidate_pairs(spark):
    candidate_ratios = []
    for count in (2_000, 4_000):
        rows = enumerate(
            make_anisotropic_vectors(count, np.random.default_rng(count)).tolist()
        )
        nodes = make_embeddings(spark, rows).selectExpr(
            "vec_id AS node", "embedding AS vector", "1L AS copies"
        )
        members, pairs = plan_comparisons(nodes, fit_index(nodes, 0.95), 0.95)
        tiles = collect_sorted_rows(
            in_tiles(members, BLOCK_ROWS).groupBy(*TILE_KEY).count(), "count"
        )
        candidate_ratios.append(
            (pairs.count() + sum(math.comb(size, 2) for (size,) in tiles))
            / math.comb(count, 2)
        )
    assert candidate_ratios[1] < candidate_ratios[0] < 0.1


@pytest.mark.parametrize("index", [None, LatticeIndex(tables=6, lattices=2)])
def test_recall_on_anisotropic_vectors_with_fine_or_coarse_cells(spark, index):
    rng = np.random.default_rng(3)
    vectors = make_anisotropic_vectors(700, rng)
    vectors = np.concatenate([vectors, rotate_to_cosines(vectors[:300], 0.9501, rng)])
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    result_df = find_similar_vectors(
        make_embeddings(spark, enumerate(vectors.tolist())), index=index, block_rows=200
    )
    link_counts = np.array([row[1] for row in collect_sorted_rows(result_df)])
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.95 * expected.sum()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
    ]
    rows += [
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (None, [5.0]),
    ]
    assert collect_sorted_rows(find_similar_vectors(make_embeddings(spark, rows))) == [
        (None, 0, None, True),
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]


def test_handles_empty_table(spark):
    assert find_similar_vectors(make_embeddings(spark, [])).collect() == []
