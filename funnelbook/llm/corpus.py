"""Helpers for reading corpus tables, building row keys and materializing intermediate results."""

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.llm.arrays import SLICE_BYTES
from funnelbook.session import default_settings
from funnelbook.sources import files
from funnelbook.sources.workspace import materialize, materialize_with_cleanup

# Shuffle files are not needed after materialization, and zstd compresses text a third more than the default codec.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Cap the Arrow batch size: executors hold several copies off-heap, and tasks process slices of this size anyway.
STAGE_SETTINGS = {
    **STEP_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}

ROW_KEY = ["key_id", "key_hash"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def read_table(spark: SparkSession, folder: str | os.PathLike, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(files.join(os.fspath(folder), f"{name}.parquet"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory, clean up its shuffle files and return the materialized copy."""
    with default_settings(df.sparkSession, STEP_SETTINGS):
        return materialize(df)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` like :func:`store`, then delete the intermediate results it wrote."""
    with default_settings(spark, STAGE_SETTINGS):
        return materialize_with_cleanup(build_fn)


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to run its steps with :data:`STAGE_SETTINGS`, even when a scheduler calls it directly."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with default_settings(spark, STAGE_SETTINGS):
            return stage(spark, docs, sf_dir)

    return wrapper


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` across all shuffle partitions, for steps that are expensive for their input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def valid_utf8_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def row_key() -> list[Column]:
    """Return the :data:`ROW_KEY` columns, which are never null and match only for rows with the same id and text."""
    return [
        F.coalesce(doc_id(), F.lit(0)).alias("key_id"),
        F.xxhash64(doc_id(), valid_utf8_text()).alias("key_hash"),
    ]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")
