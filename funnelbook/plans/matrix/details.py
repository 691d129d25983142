"""Deal-level reporting filters and derived columns: client and company names, age, value and renewal status."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.dates import days_between, month_label, as_of_date
from funnelbook.functions.logic import classify, recode
from funnelbook.functions.money import weight_by_probability
from funnelbook.functions.text import contains_none, full_name
from funnelbook.operators.joins import join_dimensions
from funnelbook.rules import DEFAULT_RULES, REPORTING_DATE, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.schemas import SCHEMAS

# Columns of ``deals`` required to derive the detail columns.
DETAIL_INPUT_COLUMNS = tuple(
    name for name in SCHEMAS["deals"].names if name != "deal_type"
)

# Schema of the matrix's deal detail columns, in output order.
DETAIL_TYPES = {
    "deal_id": "bigint",
    "deal_name": "string",
    "amount": "decimal(19,2)",
    "close_date": "timestamp_ntz",
    "expected_close_date": "timestamp_ntz",
    "create_date": "timestamp_ntz",
    "created_at_local": "timestamp_ntz",
    "create_month": "string",
    "create_year": "int",
    "owner_id": "bigint",
    "owner_name": "string",
    "secondary_owner_name": "string",
    "tertiary_owner_name": "string",
    "is_closed_won": "int",
    "is_closed_lost": "int",
    "product_type": "string",
    "company_id": "bigint",
    "contact_id": "bigint",
    "deal_source": "string",
    "vertical": "string",
    "sub_vertical": "string",
    "client_name": "string",
    "company_name": "string",
    "deal_size": "string",
    "contract_value": "decimal(19,2)",
    "estimated_value": "decimal(19,2)",
    "deal_probability": "decimal(5,4)",
    "success_fee": "decimal(19,2)",
    "stage_entry_date": "timestamp_ntz",
    "days_in_current_stage": "int",
    "expected_weighted_value": "decimal(25,6)",
    "expected_fee_revenue": "decimal(25,6)",
    "member_status": "string",
    "membership_tier": "string",
    "membership_start_date": "date",
    "renewal_date": "date",
    "days_until_renewal": "int",
    "renewal_status": "string",
    "days_as_member": "int",
}
DETAIL_COLUMNS = tuple(DETAIL_TYPES)

# Columns of ``deals`` required by :func:`is_cross_sold`.
CROSS_SOLD_INPUT_COLUMNS = ("pipeline_id", "is_closed_won", "product_type")


def is_reportable(rules: Rules) -> Column:
    """True for a deal that has a name and is not a test record."""
    return contains_none(
        F.col("deal_name"), rules.test_name_terms, rules.case_sensitive
    )


def read_reportable_deals(inputs: Inputs, rules: Rules, *columns: str) -> DataFrame:
    """Return ``deal_name`` and the given columns for all reportable deals."""
    return inputs.read("deals", *dict.fromkeys(("deal_name", *columns))).filter(
        is_reportable(rules)
    )


def is_won() -> Column:
    """True for a deal that is flagged as won."""
    return F.col("is_closed_won") == 1


def outcome() -> Column:
    """Return 1 for a won deal, 0 for a lost deal and null for an open deal. The won flag takes precedence."""
    return F.when(is_won(), 1).when(F.col("is_closed_lost") == 1, 0)


def is_cross_sold(rules: Rules) -> Column:
    """True for a deal that sold one of the division's products through the general sales funnel."""
    return (
        (F.col("pipeline_id") == rules.sales_funnel_id)
        & is_won()
        & (F.col("product_type") != rules.no_product)
    )


def renewal_status(
    days_until_renewal: Column, is_delivered: Column, rules: Rules
) -> Column:
    """Classify a deal's renewal status. Renewals from 0 to ``renewal_horizon_days`` days away, inclusive, are due soon."""
    horizon = rules.renewal_horizon_days
    is_overdue = days_until_renewal < 0
    cases = {
        "No Renewal Date": days_until_renewal.isNull(),
        "Past Due - Delivered": is_overdue & is_delivered,
        "Past Due": is_overdue,
        f"Within {horizon} Days": days_until_renewal <= horizon,
    }
    return classify(cases, "Active")


def with_client_and_company_names(
    deals: DataFrame, inputs: Inputs, wide: bool = False
) -> DataFrame:
    """Add ``client_name`` and ``company_name``, keeping deals with no matching contact or company.

    Args:
        wide: Passed to :func:`join_dimensions`. Read the join keys separately so that the other deal columns are
            shuffled only once.
    """
    client_name = full_name(F.col("first_name"), F.col("last_name"))
    dimensions = {
        "contact_id": inputs.read("contacts"),
        "company_id": inputs.read("companies"),
    }
    dimensions["contact_id"] = dimensions["contact_id"].select(
        "contact_id", client_name.alias("client_name")
    )
    enriched = join_dimensions(deals, dimensions, spread_by=["deal_id"], wide=wide)
    return enriched.withColumn(
        "client_name", F.coalesce("client_name", full_name(F.lit(None), F.lit(None)))
    )


def date_dependent_measures(
    rules: Rules, as_of: date | None, is_delivered: Column
) -> dict[str, Column]:
    """Return expressions for all measures that depend on the as-of date, derived from other detail columns."""
    reference_date = as_of_date(as_of)
    days_until_renewal = days_between(reference_date, "renewal_date")
    return {
        "days_in_current_stage": days_between("stage_entry_date", reference_date),
        "days_until_renewal": days_until_renewal,
        "renewal_status": renewal_status(days_until_renewal, is_delivered, rules),
        "days_as_member": days_between("membership_start_date", reference_date),
    }


def with_measures(
    deals: DataFrame, rules: Rules, as_of: date | None, is_delivered: Column
) -> DataFrame:
    """Add the creation period, the stage age, the weighted values and the membership measures."""
    renamed = deals.withColumnsRenamed(
        {"created_at_utc": "create_date", "stage_entered_at": "stage_entry_date"}
    )
    static_measures = {
        "create_month": month_label("create_date"),
        "create_year": F.year("create_date"),
        "expected_weighted_value": weight_by_probability("estimated_value"),
        "expected_fee_revenue": weight_by_probability("success_fee"),
        "membership_tier": recode(F.col("membership_tier"), rules.tier_names),
    }
    return renamed.withColumns(
        static_measures | date_dependent_measures(rules, as_of, is_delivered)
    )


def deal_details(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """List the reportable deals across all funnels, with their client name, company name and measures."""
    inputs = open_inputs(spark, source)
    deals = with_client_and_company_names(
        read_reportable_deals(inputs, rules, *DETAIL_INPUT_COLUMNS), inputs, wide=True
    )
    return with_measures(deals, rules, as_of, is_delivered=F.lit(False)).select(
        *DETAIL_COLUMNS
    )
