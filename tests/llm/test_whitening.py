import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from funnelbook.llm.queries import whitened_embeddings
from funnelbook.llm.whitening import ExactMean, Whitener, whiten_embeddings
from tests.llm.support import make_embeddings, run_as_stream
from tests.support import physical_plan, collect_sorted_rows


def whiten_with_svd(
    points: np.ndarray, train: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened points and explained variance ratios, without computing a covariance matrix."""
    _, singular, axes = np.linalg.svd(train - train.mean(axis=0), full_matrices=False)
    axes *= np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )
    return (points - train.mean(axis=0)) @ axes.T * math.sqrt(
        len(train)
    ) / singular, singular**2 / sum(singular**2)


def deviations(points: np.ndarray, train: np.ndarray) -> list[int]:
    return (
        ((len(train) * points.astype(object) - train.astype(object).sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )


def test_sample_embeddings_match_svd_reference(spark, data_dir):
    table = (
        pq.read_table(data_dir / "sf0.01/embeddings.parquet")
        .sort_by("vec_id")
        .to_pydict()
    )
    points = np.floor(256 * np.array(table["embedding"])).astype(np.int64)
    train = np.unique(points, axis=0)
    whitened, explained = whiten_with_svd(points, train)

    actual = (
        whitened_embeddings(spark, str(data_dir / "sf0.01"))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    deviation_rows = zip(table["vec_id"], deviations(points, train))
    expected = [
        [vec_id, component, len(train), value]
        for vec_id, value in deviation_rows
        for component in (1, 2, 3, 4)
    ]
    assert (
        actual[["vec_id", "component", "n", "deviation"]].to_numpy().tolist()
        == expected
    )
    assert actual["whitened"].to_numpy() == pytest.approx(
        whitened[:, :4].ravel(), abs=1e-9
    )
    assert actual["explained"].to_numpy() == pytest.approx(
        np.tile(explained[:4], len(points))
    )
    assert (
        actual["identity_error"].nunique() == 1
        and actual["identity_error"].max() < 1e-12
    )


@pytest.mark.parametrize("count_copies", [False, True])
def test_count_copies_controls_duplicate_weighting_under_skew(
    spark, as_if_large, count_copies
):
    rng = np.random.default_rng(0)
    points = np.floor(
        rng.normal(size=(200, 6)) @ rng.normal(scale=40, size=(6, 6))
    ).astype(np.int64)
    points = np.concatenate([points, np.repeat(points[:1], 100, axis=0)])
    vectors = (points + rng.uniform(0.1, 0.9, points.shape)) / 256
    result = whiten_embeddings(
        make_embeddings(spark, enumerate(vectors.tolist())), count_copies=count_copies
    )

    train = points if count_copies else points[:200]
    ids, whitened, actual_deviations = zip(*collect_sorted_rows(result.rows))
    assert list(ids) == list(range(300)) and list(actual_deviations) == deviations(
        points, train
    )
    assert np.array(whitened) == pytest.approx(
        whiten_with_svd(points, train)[0], abs=1e-8
    )
    assert result.whitener.centre.weight == len(train) and result.identity_error < 1e-9
    assert "_salt" in physical_plan(result.rows)


def test_whitening_is_invariant_to_large_offset(spark):
    points = np.random.default_rng(1).integers(-9, 9, (50, 3)).astype(float)
    base, shifted = (
        whiten_embeddings(make_embeddings(spark, enumerate((points + offset).tolist())))
        for offset in (0, 2.0**44)
    )
    for base_row, shifted_row in zip(
        collect_sorted_rows(base.rows), collect_sorted_rows(shifted.rows), strict=True
    ):
        assert (
            shifted_row[1] == pytest.approx(base_row[1], abs=1e-12)
            and shifted_row[2] == base_row[2]
        )


def test_deviations_stay_exact_for_a_trillion_vectors():
    mean = ExactMean(10**12 + 1, (-(10**14) - 7, 10**15 + 3))
    points = [[5, -9], [2**40, -(2**63)]]
    for point in points:
        expected = sum(
            (mean.weight * value - total) ** 2 for value, total in zip(point, mean.sums)
        )
        assert mean.deviations(np.array([point])) == [expected]


def test_handles_edge_case_rows_and_zero_variance_components(spark):
    invalid_vectors = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        (None, [1.0, 2.0]),
        (1, [3.0, 6.0]),
        (1, [3.0, 6.0]),
        (2, []),
        (3, [1.0] * 10_000),
    ]
    result = whiten_embeddings(
        make_embeddings(spark, [*rows, *enumerate(invalid_vectors, 4)]), scale=1
    )
    low = (None, [pytest.approx(-1)], 20)
    high = (1, [pytest.approx(1)], 20)
    assert collect_sorted_rows(result.rows) == [
        low,
        high,
        high,
        (2, None, None),
        (3, None, None),
    ]
    assert result.whitener.explained == [pytest.approx(1)]


def test_equal_variance_components_are_uncorrelated(spark):
    corners = [[x, y] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    whitened = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                whiten_embeddings(make_embeddings(spark, enumerate(corners))).rows
            )
        ]
    )
    assert whitened.T @ whitened / 4 == pytest.approx(np.eye(2))


def test_handles_single_distinct_vector_and_empty_table(spark, tmp_path):
    assert collect_sorted_rows(
        whiten_embeddings(make_embeddings(spark, [(1, [0.0]), (2, [-0.0])])).rows
    ) == [(1, [], 0), (2, [], 0)]
    make_embeddings(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_saved_whitener_transforms_stream_of_unseen_vectors(spark, tmp_path):
    train, unseen = np.random.default_rng(2).integers(-50, 50, (2, 40, 4)) * [
        1,
        2,
        3,
        4,
    ]
    result = whiten_embeddings(
        make_embeddings(spark, enumerate((train / 8).tolist())), components=3, scale=8
    )
    result.whitener.to_table(spark).write.parquet(str(tmp_path / "whitener"))
    whitener = Whitener.from_table(spark.read.parquet(str(tmp_path / "whitener")))
    assert (
        whitener.centre == result.whitener.centre
        and (whitener.axes == result.whitener.axes).all()
    )

    invalid_rows = [
        (-4, None),
        (-3, [1.0, None, 1.0, 1.0]),
        (None, []),
        (-1, [1.0] * 10_000),
    ]
    input_df = make_embeddings(
        spark, [*invalid_rows, *enumerate((unseen / 8).tolist())] * 2
    )
    actual = collect_sorted_rows(run_as_stream(input_df, whitener.transform, tmp_path))[
        ::2
    ]
    assert actual[:2] == [(None, None), (-1, None)]
    assert np.array([vector for _, vector in actual[2:]]) == pytest.approx(
        whiten_with_svd(unseen, train)[0][:, :3]
    )
    assert whitener.transform(make_embeddings(spark, [])).collect() == []


def test_from_table_loads_empty_whitener_and_rejects_multiple_rows(spark):
    table = whiten_embeddings(make_embeddings(spark, [])).whitener.to_table(spark)
    result_df = Whitener.from_table(table).transform(
        make_embeddings(spark, [(1, []), (2, [1.0])])
    )
    assert collect_sorted_rows(result_df) == [(1, None), (2, None)]
    with pytest.raises(ValueError, match="one row"):
        Whitener.from_table(table.union(table))
