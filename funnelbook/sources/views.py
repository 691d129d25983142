"""Publishes results as SQL views, either temporary or persisted in the catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelbook.sources.schemas import quoted
from funnelbook.sources.tables import overwrite_table
from funnelbook.sources.workspace import output_folder


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view, which is re-evaluated on each read, and return it.

    The view lives as long as the application. Its other sessions can query it as ``global_temp.<name>``.
    """
    df.createOrReplaceGlobalTempView(name)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_results(
    results: Mapping[str, DataFrame], output: str | None = None
) -> dict[str, DataFrame]:
    """Publish each result as a temporary view or, if ``output`` is set, write it there and register a catalog view."""
    return {
        name: (
            publish_view(df, name)
            if output is None
            else overwrite_table(df, str(output), name, view=name)
        )
        for name, df in results.items()
    }


def publish_table(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Publish one result like :func:`publish_results`, but always write it, by default to the shared folder."""
    if output is None:
        df = overwrite_table(df, output_folder(df.sparkSession, None, "table"), name)
    return publish_results({name: df}, output)[name]


def qualified_view_name(
    spark: SparkSession, name: str, output: str | None = None
) -> str:
    """Return the fully qualified name that other sessions use to query a result published with this ``output``."""
    if output is None:
        return f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}"
    return f"{quoted(spark.catalog.currentCatalog())}.{quoted(spark.catalog.currentDatabase())}.{name}"
