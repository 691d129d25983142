"""Quantizes embeddings to integers so that sums and distances are exact regardless of summation order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``point``, which holds floor(``scale`` * x) for each component x of ``embedding``.

    Rows are dropped if the vector is null or has a null or non-finite component. Coordinates outside the 64-bit
    integer range are clamped.
    """
    vector = F.col("embedding").cast("array<double>")
    return embeddings.filter(
        F.forall(vector, lambda value: F.abs(value) < math.inf)
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(vector, lambda value: F.floor(value * scale)).alias("point"),
    )
