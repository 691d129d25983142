"""Predict missing labels from text: deal product types and ledger line subcategories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.dates import is_before
from funnelbook.functions.features import categorical_features, magnitude_features
from funnelbook.functions.logic import is_true
from funnelbook.operators.bayes import fit_naive_bayes
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.rules import DEFAULT_RULES, TRAINING_CUTOFF, Rules
from funnelbook.sources.inputs import Source, open_inputs


def product_type_model(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the product type of every deal outside the training set. The report groups cross-sold deals by it.

    A type is known if it matches a reported funnel's display name or ``rules.no_product``.
    """
    inputs = open_inputs(spark, source)
    attributes = ("pipeline_id", "deal_type", "deal_source")
    amounts = ("amount", "estimated_value")
    offers = (
        inputs.read("label_rules")
        .filter("kind = 'pipeline'")
        .selectExpr("display_name AS offer")
        .distinct()
    )
    known_type = F.when(
        F.col("product_type") == rules.no_product, rules.no_product
    ).otherwise(F.col("offer"))
    deals = (
        inputs.read(
            "deals",
            "deal_id",
            "deal_name",
            "created_at_utc",
            "product_type",
            *attributes,
            *amounts
        )
        .join(
            broadcast_if_small(offers), F.col("product_type") == F.col("offer"), "left"
        )
        .withColumn("known_type", known_type)
    )
    is_training = is_true(is_before("created_at_utc", cutoff)) & F.isnotnull(
        "known_type"
    )
    features = categorical_features(*attributes) + magnitude_features(*amounts)
    prediction = fit_naive_bayes(
        deals.filter(is_training), "known_type", "deal_name", features
    )
    return deals.filter(~is_training).select(
        "deal_id", "known_type", prediction.alias("predicted_type")
    )


def ledger_subcategory_model(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the subcategory of every line outside the training set, to categorize lines that have no product."""
    inputs = open_inputs(spark, source)
    attributes = ("subsidiary_id", "source_type")
    products = inputs.read("products", "product_key", "subcategory_name").toDF(
        "product_key", "known_subcategory"
    )
    ledger = inputs.read(
        "ledger",
        "line_id",
        "gl_date",
        "product_key",
        "line_description",
        "amount",
        *attributes
    )
    lines = ledger.join(broadcast_if_small(products), "product_key", "left")
    is_training = is_true(is_before("gl_date", cutoff)) & F.isnotnull(
        "known_subcategory"
    )
    features = categorical_features(*attributes) + magnitude_features("amount")
    prediction = fit_naive_bayes(
        lines.filter(is_training), "known_subcategory", "line_description", features
    )
    return lines.filter(~is_training).select(
        "line_id", "known_subcategory", prediction.alias("predicted_subcategory")
    )
