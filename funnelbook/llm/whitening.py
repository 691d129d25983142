"""PCA whitening: centres embeddings, projects them onto their principal components and scales each to unit variance.

Vectors are first deduplicated with a map-side aggregation, and weighted either by their row count or by 1. Each task
computes a partial scatter matrix from its centred, weighted vectors, and Spark sums those, so the driver collects only
the covariance. Each distinct vector is whitened once and joined back to the input rows on a 128-bit digest, with
salting for heavily duplicated vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.llm.arrays import lists_to_matrix, matrix_to_lists
from funnelbook.llm.corpus import store
from funnelbook.llm.grid import quantize_embeddings
from funnelbook.operators.joins import join_dimensions

_DIGEST_COLUMNS = ("digest_high", "digest_low")
_DECIMAL_PRECISION = 38

# A transform is serialized as one row, with a list of components for each axis.
_TRANSFORM_SCHEMA = pa.schema(
    {
        "scale": pa.int64(),
        "weight": pa.int64(),
        "sums": pa.list_(pa.decimal128(_DECIMAL_PRECISION)),
        "axes": pa.list_(pa.list_(pa.float64())),
        "variances": pa.list_(pa.float64()),
        "total_variance": pa.float64(),
    }
)


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of integer vectors: their weighted ``sums`` divided by their total ``weight``."""

    weight: int
    sums: tuple[int, ...]

    def _parts(self) -> tuple[list[int], list[int]]:
        return [total // self.weight for total in self.sums], [
            total % self.weight for total in self.sums
        ]

    def subtract_from(self, vectors: np.ndarray) -> np.ndarray:
        """Centre vectors. The mean's integer part is subtracted first, so a large common offset loses no precision."""
        quotients, remainders = (np.array(part, float) for part in self._parts())
        return vectors - quotients - remainders / self.weight

    def deviations(self, points: np.ndarray) -> list[int]:
        """Return the exact sum of (weight * x - sums)^2 for each integer vector x."""
        quotients, remainders = self._parts()
        max_abs = max(int(points.max()), -int(points.min())) + max(map(abs, quotients))
        dtype = (
            np.int64
            if max_abs * max(max_abs, self.weight) * len(quotients) < 2**63
            else object
        )
        shifted = points.astype(dtype) - np.array(quotients, dtype)
        constant = sum(r**2 for r in remainders)
        terms = zip(
            (shifted * shifted).sum(axis=1).tolist(),
            (shifted @ np.array(remainders, dtype)).tolist(),
        )
        return [
            self.weight * (self.weight * squared_norm - 2 * dot) + constant
            for squared_norm, dot in terms
        ]


@dataclass(frozen=True)
class Whitener:
    """A fitted whitening transform.

    Attributes:
        axes: A unit eigenvector per column, by descending variance, signed so its largest-magnitude entry is positive.
        variances: The eigenvalue of each axis.
        total_variance: The trace of the covariance matrix.
        scale: The number of quantization steps per unit of an embedding.
    """

    centre: ExactMean
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    scale: int

    @classmethod
    def from_table(cls, table: DataFrame) -> "Whitener":
        """Load a transform serialized by :meth:`to_table`."""
        if len(rows := table.select(*_TRANSFORM_SCHEMA.names).take(2)) != 1:
            raise ValueError("a stored transform has exactly one row")
        scale, weight, sums, axes, variances, total_variance = rows[0]
        axes = np.array(axes, float).reshape(len(variances), len(sums)).T
        return cls(
            ExactMean(weight, tuple(map(int, sums))),
            axes,
            np.array(variances, float),
            total_variance,
            scale,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the transform losslessly as one row, to be stored alongside the whitened vectors."""
        pca = (self.axes.T.tolist(), self.variances.tolist(), self.total_variance)
        row = dict(
            zip(
                _TRANSFORM_SCHEMA.names,
                (self.scale, self.centre.weight, self.centre.sums, *pca),
                strict=True,
            )
        )
        return spark.createDataFrame(pa.Table.from_pylist([row], _TRANSFORM_SCHEMA))

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each axis."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of quantized vectors."""
        return self.centre.subtract_from(points) @ (self.axes / np.sqrt(self.variances))

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id`` and ``whitened`` for new rows, such as search queries against whitened vectors.

        This is one pass without a shuffle, so ``embeddings`` may be a stream. Invalid and duplicate rows are handled as
        in :func:`whiten_embeddings`. A transform fitted on no vectors returns null for every row.
        """

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = pc.list_value_length(batch["point"]).to_numpy()
                whitened = pa.nulls(len(batch), pa.list_(pa.float64()))
                if (valid := (lengths == len(self.centre.sums)) & (lengths > 0)).any():
                    indices = pa.array(np.cumsum(valid) - 1, mask=~valid)
                    whitened = matrix_to_lists(
                        self.apply(lists_to_matrix(batch["point"].filter(valid)))
                    ).take(indices)
                yield pa.record_batch({"vec_id": batch["vec_id"], "whitened": whitened})

        return quantize_embeddings(embeddings, self.scale).mapInArrow(
            whiten, "vec_id long, whitened array<double>"
        )


class WhiteningResult(NamedTuple):
    """The result of :func:`whiten_embeddings`.

    Attributes:
        rows: ``vec_id``, the ``whitened`` vector, and ``deviation``: the squared distance from the mean times the
            squared total weight, as an exact decimal that is null if it overflows 38 digits.
        identity_error: The maximum absolute difference between the result's covariance and the identity matrix.
    """

    rows: DataFrame
    whitener: Whitener
    identity_error: float


def _digest() -> list[Column]:
    return [
        F.xxhash64(F.lit(name), F.size("point"), "point").alias(name)
        for name in _DIGEST_COLUMNS
    ]


def _most_common_dimension(vectors: DataFrame) -> int | None:
    lengths = (
        vectors.filter("length > 0")
        .groupBy("length")
        .agg(F.sum("weight").alias("weight"))
    )
    return next(
        (row.length for row in lengths.orderBy(F.desc("weight"), "length").take(1)),
        None,
    )


def _compute_mean(vectors: DataFrame) -> ExactMean:
    weighted_value = F.col("value").cast("decimal(19,0)") * F.col("weight").cast(
        "decimal(18,0)"
    )
    totals = (
        vectors.select("weight", F.posexplode("point").alias("dimension", "value"))
        .groupBy("dimension")
        .agg(F.sum("weight").alias("weight"), F.sum(weighted_value).alias("total"))
        .collect()
    )
    return ExactMean(
        totals[0].weight if totals else 0,
        tuple(int(row.total) for row in sorted(totals)),
    )


def _compute_covariance(vectors: DataFrame, column: str, mean: ExactMean) -> np.ndarray:
    """Return the weighted covariance of vectors with the given ``mean``, normalized by the total weight."""
    if not (dim := len(mean.sums)):
        return np.zeros((0, 0))

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for batch in filter(len, batches):
            scaled = (
                mean.subtract_from(lists_to_matrix(batch[column]))
                * np.sqrt(batch["weight"].to_numpy())[:, None]
            )
            scatter += scaled.T @ scaled
        cells = np.flatnonzero(np.tril(scatter))
        yield pa.record_batch({"cell": cells, "product": scatter.ravel()[cells]})

    partial_sums = vectors.select(column, "weight").mapInArrow(
        compute_scatter, "cell long, product double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("product").alias("total")).toArrow()
    lower = np.zeros((dim, dim))
    lower.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy() / mean.weight
    return lower + np.tril(lower, -1).T


def _fit_whitener(vectors: DataFrame, components: int | None, scale: int) -> Whitener:
    mean = _compute_mean(vectors)
    covariance = _compute_covariance(vectors, "point", mean)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = len(variances) * np.finfo(float).eps * np.trace(covariance)
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return Whitener(
        mean,
        axes[:, top_indices] * signs,
        variances[top_indices],
        float(np.trace(covariance)),
        scale,
    )


def _apply_whitener(vectors: DataFrame, whitener: Whitener) -> DataFrame:
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points, limit = lists_to_matrix(batch["point"]), 10**_DECIMAL_PRECISION
            deviations = [
                value if value < limit else None
                for value in whitener.centre.deviations(points)
            ]
            result = batch.drop_columns("point").append_column(
                "whitened", matrix_to_lists(whitener.apply(points))
            )
            yield result.append_column(
                "deviation", pa.array(deviations, pa.decimal128(_DECIMAL_PRECISION))
            )

    added_fields = f"whitened array<double>, deviation decimal({_DECIMAL_PRECISION},0)"
    schema = f"digest_high long, digest_low long, weight long, {added_fields}"
    return store(
        vectors.select(*_DIGEST_COLUMNS, "weight", "point").mapInArrow(whiten, schema)
    )


def whiten_embeddings(
    embeddings: DataFrame,
    components: int | None = None,
    count_copies: bool = False,
    scale: int = 256,
    dimensions: int | None = None,
) -> WhiteningResult:
    """Whiten rows of ``vec_id`` and ``embedding``, after quantizing each component x to floor(``scale`` * x).

    Rows whose vector is null, or contains a null or non-finite component, are dropped. All others are returned,
    including duplicates and rows without an id. Zero-variance directions cannot be whitened and yield no component, so
    an input with one distinct vector whitens to an empty vector. Components of equal variance form an arbitrary
    orthogonal basis of their subspace. An empty input returns no rows and a transform without axes.

    Args:
        components: The number of principal components to keep. Defaults to all.
        count_copies: Weight each vector by its row count. By default it counts once, so duplicates do not bias the fit.
        dimensions: The expected vector length. Defaults to the most common one. Vectors of any other length, including
            empty ones, are not from the same embedding space: they are excluded from the fit and get null results.
    """
    points = quantize_embeddings(embeddings, scale)
    weight = F.col("count") if count_copies else F.lit(1).cast("long")
    counts = points.groupBy("point").count()
    deduped = store(
        counts.select(
            *_digest(), weight.alias("weight"), F.size("point").alias("length"), "point"
        )
    )
    valid_vectors = deduped.filter(
        F.col("length") == (dimensions or _most_common_dimension(deduped))
    )

    whitener = _fit_whitener(valid_vectors, components, scale)
    whitened = _apply_whitener(valid_vectors, whitener)
    num_components = len(whitener.variances)
    covariance = _compute_covariance(
        whitened, "whitened", ExactMean(whitener.centre.weight, (0,) * num_components)
    )
    rows = join_dimensions(
        points.select("vec_id", *_digest()),
        {_DIGEST_COLUMNS: whitened},
        spread_by=["vec_id"],
        costly=True,
    )
    identity_error = float(np.abs(covariance - np.eye(num_components)).max(initial=0))
    return WhiteningResult(
        rows.select("vec_id", "whitened", "deviation"), whitener, identity_error
    )
