"""Column completeness metrics for any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` for each column in a single pass.

    Counts are zero for empty input. Columns are referenced by position, so their names may contain any character.
    """
    positional_names = [f"column_{index}" for index in range(len(df.columns))]
    non_null_counts = ", ".join(f"count({name})" for name in positional_names)
    return (
        df.toDF(*positional_names)
        .selectExpr("count(*) AS row_count", f"array({non_null_counts}) AS filled")
        .withColumn("column_name", F.lit(df.columns))
        .select("row_count", F.inline(F.arrays_zip("column_name", "filled")))
        .selectExpr("column_name", "row_count", "row_count - filled AS null_count")
    )
