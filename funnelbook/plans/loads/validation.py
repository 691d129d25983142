"""Parses and validates the raw deal records, quarantining the invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.logic import classify
from funnelbook.functions.text import is_blank, parse_amount, parse_flag
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.tables import overwrite_table
from funnelbook.sources.workspace import output_folder

_VALIDATION_COLUMNS = (
    "deal_id",
    "stage_id",
    "modified_at",
    "extracted_at",
    "extract_kind",
    "amount",
    "is_closed_won",
    "problem",
)


def with_orphan_flag(records: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``is_orphan``, true if the stage id is null or missing from the lookup. Supports streaming DataFrames."""
    known_stages = (
        inputs.read("stages", "stage_id").distinct().withColumn("is_known", F.lit(True))
    )
    joined = records.join(broadcast_if_small(known_stages), "stage_id", "left")
    return joined.select(*records.columns, F.isnull("is_known").alias("is_orphan"))


def typed_values() -> dict[str, Column]:
    """Return expressions that parse the raw amount and won flag as numbers, or null if parsing fails."""
    return {
        "amount": parse_amount(F.col("amount")),
        "is_closed_won": parse_flag(F.col("is_closed_won")),
    }


def validate_records(records: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``problem``, the first validation check that each raw record fails, or null if the record is valid."""
    is_malformed = {
        name: ~is_blank(F.col(name)) & parsed.isNull()
        for name, parsed in typed_values().items()
    }
    error_conditions = {
        "no_deal_id": F.isnull("deal_id"),
        "no_modified_at": F.isnull("modified_at"),
        "unknown_stage": F.col("is_orphan"),
        "bad_amount": is_malformed["amount"],
        "bad_flag": is_malformed["is_closed_won"],
    }
    return (
        with_orphan_flag(records, inputs)
        .withColumn("problem", classify(error_conditions))
        .drop("is_orphan")
    )


def raw_deal_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split the raw records into the tables ``accepted_deals`` and ``quarantined_deals``, overwriting both.

    An extract that does not match its declared schema is rejected entirely. Accepted records are stored with a parsed
    amount and won flag; quarantined records keep their raw strings and their first validation error in ``problem``.
    The result has one row per record, read back from the two tables.
    """
    inputs = open_inputs(spark, source)
    records = validate_records(inputs.read("raw_deals"), inputs)
    parsed_columns = typed_values()
    folder = output_folder(spark, output, "validation")
    accepted = overwrite_table(
        records.filter("problem IS NULL").withColumns(parsed_columns).drop("problem"),
        folder,
        "accepted_deals",
    )
    quarantined = overwrite_table(
        records.filter("problem IS NOT NULL"), folder, "quarantined_deals"
    )
    return accepted.unionByName(
        quarantined.withColumns(parsed_columns), allowMissingColumns=True
    ).select(*_VALIDATION_COLUMNS)
