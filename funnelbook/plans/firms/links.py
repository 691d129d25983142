"""Links ledger customers to CRM companies by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.names import normalize_name
from funnelbook.operators.joins import join_dimensions
from funnelbook.operators.similarity import find_one_edit_pairs
from funnelbook.operators.stacking import union_by_name
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.tables import overwrite_table
from funnelbook.sources.workspace import materialize, output_folder

# Below this length, names that differ by one character are more likely to be different firms than a typo.
MIN_TYPO_LENGTH = 8


def read_company_name_keys(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return each ``company_id`` with its normalized name as ``name_key``."""
    return inputs.read("companies").select(
        "company_id",
        normalize_name("company_name", rules.legal_forms).alias("name_key"),
    )


def read_customer_name_keys(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return each ``customer_key`` with its normalized name as ``name_key``."""
    customers = inputs.read("ledger_customers", "customer_key", "customer_name")
    return customers.select(
        "customer_key",
        normalize_name("customer_name", rules.legal_forms).alias("name_key"),
    )


def match_customers_to_companies(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return each customer's count of companies matched on normalized name, with ``company_id`` if the match is unique."""
    companies_by_name = (
        read_company_name_keys(inputs, rules)
        .groupBy("name_key")
        .agg(F.count("*").alias("matches"), F.min("company_id").alias("company_id"))
    )
    return join_dimensions(
        read_customer_name_keys(inputs, rules),
        {"name_key": companies_by_name},
        spread_by=["customer_key"],
    ).selectExpr(
        "customer_key",
        "name_key",
        "coalesce(matches, 0) AS match_count",
        "if(matches = 1, company_id, NULL) AS company_id",
    )


def customer_company_links(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Count the companies that share each customer's normalized name, and link the customer if there is exactly one.

    Overwrites the ``customer_companies`` table with the unambiguous links.
    """
    links = materialize(match_customers_to_companies(open_inputs(spark, source), rules))
    unambiguous_links = links.filter("company_id IS NOT NULL").select(
        "customer_key", "company_id"
    )
    overwrite_table(
        unambiguous_links, output_folder(spark, output, "links"), "customer_companies"
    )
    return links


def customer_company_near_matches(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For customers with no exact match, return every company whose normalized name is at edit distance 1."""
    inputs = open_inputs(spark, source)
    records = materialize(
        union_by_name(
            read_customer_name_keys(inputs, rules),
            read_company_name_keys(inputs, rules),
        )
    )
    customers = records.filter("customer_key IS NOT NULL").selectExpr(
        "customer_key", "name_key AS customer_name_key"
    )
    companies = records.filter("company_id IS NOT NULL").selectExpr(
        "company_id", "name_key AS company_name_key"
    )

    names = materialize(
        records.groupBy("name_key").agg((F.count("company_id") > 0).alias("in_crm"))
    )
    unmatched_names = names.filter(
        ~F.col("in_crm") & (F.length("name_key") >= MIN_TYPO_LENGTH)
    )
    typo_matches = find_one_edit_pairs(
        unmatched_names.select("name_key"), names.filter("in_crm").select("name_key")
    )
    # Either join key may be heavily skewed; AQE can split skewed partitions on both sides of these inner joins.
    return (
        typo_matches.toDF("customer_name_key", "company_name_key")
        .join(customers, "customer_name_key")
        .join(companies, "company_name_key")
        .select("customer_key", "company_id", "customer_name_key", "company_name_key")
    )
