"""Unions DataFrames by column name, preserving duplicate rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_by_name(
        *(df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    )
