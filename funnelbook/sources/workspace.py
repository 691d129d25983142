"""Shared storage for intermediate results that must survive executor loss."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from funnelbook.sources import files

# Paths written by materialize during the innermost call to materialize_with_cleanup.
_steps: ContextVar[list[str]] = ContextVar("steps")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names. Only a local session may go without the setting."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="funnelbook-"))
    return spark.sparkContext.getCheckpointDir()


def output_folder(
    spark: SparkSession, output: str | os.PathLike | None, prefix: str
) -> str:
    """Return the folder for a job's tables: ``output`` if given, otherwise a unique path in the shared folder."""
    if output is not None:
        return os.fspath(output)
    run_folder = f"funnelbook-{spark.sparkContext.applicationId}"
    return files.join(shared_folder(spark), run_folder, f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This truncates the lineage, avoiding recomputation after executor loss, and gives later joins size statistics.
    """
    spark = df.sparkSession
    path = output_folder(spark, None, "step")
    df.write.parquet(path)
    _steps.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete only the intermediate results that it materialized.

    ``build_df`` must not retain any other DataFrame for later use, since it could depend on the deleted files.
    """
    token = _steps.set(intermediate_paths := [])
    try:
        df = build_df()
    finally:
        _steps.reset(token)
    materialized_df = materialize(df)
    for path in intermediate_paths:
        file_system, folder = files.resolve_hadoop_path(df.sparkSession, path)
        file_system.delete(folder, True)
    return materialized_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the block and unpersist it on exit. Preserves lineage and leaves no files."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
