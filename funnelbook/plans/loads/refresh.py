"""Upserts the raw extracts into the curated deals and republishes the matrix."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.logic import classify, is_true
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.patching import (
    CHANGED,
    IS_NEW,
    PATCH,
    patch_rows,
    patch_column,
)
from funnelbook.operators.versions import latest_per_key
from funnelbook.plans.history.stays import get_stage_intervals
from funnelbook.plans.history.versions import VERSION_ORDER, is_archived
from funnelbook.plans.loads.validation import validate_records, typed_values
from funnelbook.plans.matrix.stages import get_stage_outcomes
from funnelbook.plans.matrix.view import MATRIX_TABLES, publish_matrix
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.tables import overwrite_table
from funnelbook.sources.workspace import materialize, output_folder

# Curated columns populated from the raw extracts. The other CRM fields are loaded separately.
DELIVERED_COLUMNS = (
    "deal_name",
    "stage_id",
    "pipeline_id",
    "deal_type",
    "amount",
    "is_closed_won",
)


def get_latest_versions(inputs: Inputs) -> DataFrame:
    """Return the latest raw version of each deal, with unparsed values and any validation error in ``problem``."""
    raw_deals = inputs.read("raw_deals")
    return validate_records(
        latest_per_key(raw_deals, "deal_id", [*VERSION_ORDER, "extract_kind"]).select(
            *raw_deals.columns
        ),
        inputs,
    )


def _update_expressions() -> dict[str, Column]:
    """Return update expressions for the curated columns. Entry time and lost flag update only on a stage change."""
    is_accepted = patch_column("is_accepted")
    stage_changed = is_accepted & ~patch_column("stage_id").eqNullSafe(
        F.col("stage_id")
    )
    conditions = dict.fromkeys(DELIVERED_COLUMNS, is_accepted) | dict.fromkeys(
        ["stage_entered_at", "is_closed_lost"], stage_changed
    )
    return {
        name: F.when(condition, patch_column(name)).otherwise(F.col(name))
        for name, condition in conditions.items()
    }


def upsert_deals(inputs: Inputs, versions: DataFrame) -> DataFrame:
    """Upsert :func:`get_latest_versions` into the curated deals, adding ``refresh_action`` and ``changed_columns``.

    Deals archived in the CRM remain in the result with the action 'removed'. Archived or invalid versions are never
    inserted.
    """
    stage_entries = (
        get_stage_intervals(inputs)
        .filter("left_at IS NULL")
        .selectExpr("deal_id", "entered_at AS stage_entered_at")
    )
    lost_flags = get_stage_outcomes(inputs).selectExpr(
        "stage_id", "int(loses) AS is_closed_lost"
    )
    patches = (
        versions.withColumns(
            {**typed_values(), "is_accepted": F.isnull("problem") & ~is_archived()}
        )
        .join(broadcast_if_small(lost_flags), "stage_id", "left")
        .join(stage_entries, "deal_id", "left")
    )
    actions = {
        "inserted": F.col(IS_NEW),
        "removed": is_archived(f"{PATCH}.is_archived"),
        "held": patch_column("problem").isNotNull(),
        "updated": F.size(CHANGED) > 0,
    }
    deals = inputs.read("deals")
    return (
        patch_rows(deals, patches, "deal_id", _update_expressions())
        .filter(~F.col(IS_NEW) | is_true(patch_column("is_accepted")))
        .select(
            *deals.columns,
            classify(actions, "unchanged").alias("refresh_action"),
            CHANGED,
        )
    )


def curated_deal_refresh(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh the curated deals from the raw extracts, publish the matrix, and return the refreshed deals.

    Only the latest version of each deal is used. A valid version overwrites ``DELIVERED_COLUMNS``, including with
    nulls, and the deal is 'inserted', 'updated' or 'unchanged'. Otherwise the deal is 'held' at its current values,
    since any older version is known to be stale. Archived deals are removed even if their latest version is invalid.

    Overwrites ``curated_deals`` with the deals and ``held_versions`` with the invalid versions; inputs are not
    modified. The quarantine table is written first and the view last, so an interrupted run never exposes a held deal
    without its validation error, or a view over incomplete data. Rerun to recover.
    """
    inputs = open_inputs(spark, source)
    inputs.check("raw_deals", *MATRIX_TABLES)
    folder = output_folder(spark, output, "refresh")
    versions = materialize(get_latest_versions(inputs))
    overwrite_table(versions.filter("problem IS NOT NULL"), folder, "held_versions")
    active_deals = upsert_deals(inputs, versions).filter("refresh_action != 'removed'")
    deals = overwrite_table(active_deals.drop(CHANGED), folder, "curated_deals")
    publish_matrix(spark, inputs.replacing("deals", deals), rules, as_of, output=output)
    return deals


def deal_refresh_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize a dry run of :func:`curated_deal_refresh`, without writing anything.

    Returns one row per action and set of changed columns, with a deal count and a sample deal id.
    Use it to catch a missing field or mass archival in the feed before it affects a report.
    """
    inputs = open_inputs(spark, source)
    changed_columns = F.when(
        F.col("refresh_action") == "updated", F.array_join(F.sort_array(CHANGED), ", ")
    )
    return (
        upsert_deals(inputs, get_latest_versions(inputs))
        .groupBy("refresh_action", changed_columns.alias(CHANGED))
        .agg(F.count("*").alias("deal_count"), F.min("deal_id").alias("first_deal_id"))
    )
