"""Readers for the three deal layers: the full extract, the incremental extract and the curated table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.operators.stacking import union_by_name
from funnelbook.sources.inputs import Inputs
from funnelbook.sources.schemas import FULL

CURATED = "curated"


def read_full_extract(inputs: Inputs, *columns: str) -> DataFrame:
    """Return the given columns of the full extract."""
    return (
        inputs.read("raw_deals", "extract_kind", *columns)
        .filter(F.col("extract_kind") == FULL)
        .drop("extract_kind")
    )


def deal_layers(inputs: Inputs, extracts: Sequence[str], *columns: str) -> DataFrame:
    """Union the given columns of the named extracts and the curated deals, labeling each row with its ``layer``."""
    raw = inputs.read("raw_deals", "extract_kind", *columns).withColumnRenamed(
        "extract_kind", "layer"
    )
    curated = inputs.read("deals", *columns).withColumn("layer", F.lit(CURATED))
    # The extracts store flags and amounts as strings, which may not be castable to the curated types.
    string_casts = {
        name: F.col(name).cast("string")
        for name, dtype in raw.dtypes
        if dtype == "string"
    }
    return union_by_name(
        raw.filter(F.col("layer").isin(*extracts)), curated.withColumns(string_casts)
    )
