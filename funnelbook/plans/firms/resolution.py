"""Entity resolution of CRM companies and ledger customers into firms.

Records with the same name, ignoring case, accents, punctuation and legal form, belong to one firm. A name may also be
a variant of a CRM name: a typo in the ledger, or a name with trailing words added or removed. A variant match scores
lower when there are competing candidates, and higher for each won deal followed soon after by a ledger sale of the
same amount. Each name is linked to its best match, and each connected component of names is one firm.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.money import total, total_or_zero
from funnelbook.functions.names import normalize_name, without_accents
from funnelbook.operators.asof import first_date_within
from funnelbook.operators.components import connected_components
from funnelbook.operators.joins import join_dimensions, broadcast_if_small
from funnelbook.operators.similarity import find_word_prefix_pairs, find_one_edit_pairs
from funnelbook.operators.stacking import union_with_label
from funnelbook.plans.firms.bookings import BOOKING_HORIZON_DAYS, read_won_deals
from funnelbook.plans.firms.links import MIN_TYPO_LENGTH
from funnelbook.plans.ledger.scopes import read_sales
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.workspace import materialize

# Base confidence for each match type when there are no competing candidates.
NAME_CONFIDENCE = {"same_name": 0.95, "typo": 0.8, "extra_words": 0.6}
# Each won deal with a matching sale multiplies the remaining uncertainty by this factor.
UNCERTAINTY_FACTOR_PER_BOOKING = 0.4
MIN_SCORE = 0.5
# Confidence that a name with no matches is a separate firm.
SOLE_CANDIDATE_CONFIDENCE = 0.9


def _read_normalized_records(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return CRM and ledger records with a normalized ``name``, which is null for missing or placeholder names."""
    records_by_type = {
        "company": inputs.read("companies", "company_id", "company_name"),
        "customer": inputs.read("ledger_customers", "customer_key", "customer_name"),
    }
    records = union_with_label(
        "record_type",
        {
            record_type: df.toDF("record_id", "record_name")
            for record_type, df in records_by_type.items()
        },
    )
    normalized_records = records.withColumn(
        "name", normalize_name(without_accents("record_name"), rules.legal_forms)
    )
    return normalized_records.withColumn(
        "name",
        F.when(~F.col("name").isin(list(rules.placeholder_names)), F.col("name")),
    )


def _find_typo_matches(names: DataFrame) -> DataFrame:
    """Pair each ledger-only name with the CRM names at edit distance 1."""
    unmatched_names = names.filter(
        ~F.col("in_crm") & (F.length("name") >= MIN_TYPO_LENGTH)
    )
    return find_one_edit_pairs(
        unmatched_names.select("name"), names.filter("in_crm").select("name")
    ).toDF("name", "crm_name")


def _find_prefix_matches(names: DataFrame) -> DataFrame:
    """Pair names that differ by trailing words. ``crm_name`` is the shorter one unless only the longer is in the CRM.

    Prefixes shared by several names, such as a parent company's name and its branches, are dropped as ambiguous.
    """
    return (
        find_word_prefix_pairs(names.select("name"), min_words=2)
        .groupBy("stem")
        .agg(F.min("longer").alias("longer"), F.count("*").alias("extensions"))
        .filter("extensions = 1")
        .join(names.selectExpr("name AS stem", "in_crm"), "stem")
        .selectExpr(
            "if(in_crm, longer, stem) AS name", "if(in_crm, stem, longer) AS crm_name"
        )
        .join(
            names.filter("in_crm").selectExpr("name AS crm_name"),
            "crm_name",
            "left_semi",
        )
    )


def _find_match_candidates(names: DataFrame) -> DataFrame:
    """Return the candidate ``crm_name`` matches for each ``name``, with the base ``confidence`` of the match type."""
    typo_matches = materialize(_find_typo_matches(names))
    candidates_by_type = {
        "same_name": names.filter("in_crm").selectExpr("name", "name AS crm_name"),
        "typo": typo_matches,
        "extra_words": _find_prefix_matches(
            names.join(typo_matches, "name", "left_anti")
        ),
    }
    return union_with_label(
        "matched_by",
        {
            match_type: df.withColumn("confidence", F.lit(NAME_CONFIDENCE[match_type]))
            for match_type, df in candidates_by_type.items()
        },
    )


def _count_booked_deals(
    candidates: DataFrame, records: DataFrame, inputs: Inputs, rules: Rules
) -> DataFrame:
    """Count each candidate's deals won under ``crm_name`` with a same-amount sale to ``name`` within the booking horizon.

    The lookup runs from sales to won deals to limit join fan-out: a ledger name has few candidates, while a large
    firm's CRM name may have many variants.
    """

    def build_name_lookup(
        record_type: str, key_col: str, name_col: str
    ) -> dict[str, DataFrame]:
        return {
            key_col: records.filter(F.col("record_type") == record_type)
            .select("record_id", "name")
            .toDF(key_col, name_col)
        }

    won_deals = read_won_deals(inputs, rules, "amount", "close_date").filter(
        "amount > 0"
    )
    won_amounts = broadcast_if_small(materialize(won_deals.select("amount").distinct()))
    won_deals = join_dimensions(
        won_deals,
        build_name_lookup("company", "company_id", "crm_name"),
        spread_by=["amount", "close_date"],
    )
    sales = read_sales(inputs, rules, "customer_key", "amount", "gl_date").join(
        won_amounts, "amount", "left_semi"
    )
    sales = (
        join_dimensions(
            sales.distinct(),
            build_name_lookup("customer", "customer_key", "name"),
            spread_by=["amount", "gl_date"],
            costly=True,
        )
        .select(
            "name",
            "amount",
            F.date_sub("gl_date", BOOKING_HORIZON_DAYS).alias("earliest_close"),
        )
        .distinct()
        .join(candidates.select("name", "crm_name"), "name")
    )
    won_deals = won_deals.withColumn("closed_on", F.to_date("close_date"))
    sales_with_close_date = first_date_within(
        sales,
        "earliest_close",
        won_deals,
        "closed_on",
        ["crm_name", "amount"],
        BOOKING_HORIZON_DAYS,
    )
    return (
        sales_with_close_date.filter("closed_on IS NOT NULL")
        .groupBy("name", "crm_name")
        .agg(F.count_distinct("amount", "closed_on").alias("booked_deals"))
    )


def _match_score(confidence: Column) -> Column:
    return 1 - (1 - confidence) * F.pow(
        F.lit(UNCERTAINTY_FACTOR_PER_BOOKING), F.col("booked_deals")
    )


def _select_best_matches(
    candidates: DataFrame, booked_deal_counts: DataFrame
) -> DataFrame:
    """Return one link per name: to its best variant if that scores at least ``MIN_SCORE``, otherwise to itself.

    A name whose variants all score too low is marked 'ambiguous' and scored by the confidence that none is a match.
    """
    match_cols = ("booked_deals", "confidence", "crm_name", "matched_by")
    scored_matches = (
        candidates.join(booked_deal_counts, ["name", "crm_name"], "left")
        .fillna({"booked_deals": 0})
        .groupBy("name", F.expr("name != crm_name").alias("is_variant"))
        .agg(F.max(F.struct(*match_cols)).alias("best"), F.count("*").alias("rivals"))
        .select("name", "is_variant", "rivals", "best.*")
        .withColumn("score", _match_score(F.col("confidence") / F.col("rivals")))
    )
    fallback_values = {
        "crm_name": F.col("name"),
        "matched_by": F.lit("ambiguous"),
        "score": 1 - _match_score(F.col("confidence")),
    }
    is_rejected = F.col("score") < MIN_SCORE
    resolved_cols = {
        name: F.when(is_rejected, value).otherwise(F.col(name))
        for name, value in fallback_values.items()
    }
    best_match = F.max_by(
        F.struct("crm_name", "matched_by", "booked_deals", "score"), "is_variant"
    )
    return (
        scored_matches.withColumns(resolved_cols)
        .groupBy("name")
        .agg(best_match.alias("link"))
        .select("name", "link.*")
    )


def customer_company_resolution(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve every CRM company and ledger customer to a firm.

    Returns:
        One row per record: ``record_type`` ('company' or 'customer'), ``record_id`` and ``record_name``; ``firm_id``
        and ``firm_name``, from the firm's lowest-id company, or lowest-id customer if it has none; ``firm_records``;
        and the match details ``matched_by``, ``booked_deals`` and ``score`` (0 to 1). Low scores flag records for
        review: 'ambiguous' records have several candidate firms, and 'no_name' records score 0. Records marked
        'ambiguous', 'no_name' or 'nothing' are not linked to another name.
    """
    inputs = open_inputs(spark, source)
    records = materialize(_read_normalized_records(inputs, rules))
    in_crm = F.bool_or(F.col("record_type") == "company").alias("in_crm")
    names = materialize(records.filter("name IS NOT NULL").groupBy("name").agg(in_crm))
    candidates = materialize(_find_match_candidates(names))
    links = materialize(
        _select_best_matches(
            candidates, _count_booked_deals(candidates, records, inputs, rules)
        )
    )
    components = connected_components(links.select("name", "crm_name")).toDF(
        "name", "group"
    )

    record_key = F.concat_ws("-", "record_type", "record_id")
    linked_records = join_dimensions(
        records,
        {"name": links.join(components, "name", "left")},
        spread_by=["record_id"],
    )
    firm_members = materialize(
        linked_records.withColumn("group", F.coalesce("group", "name", record_key))
    )
    canonical_record = F.min_by(
        F.struct(record_key.alias("id"), "record_name"),
        F.struct("record_type", "record_id"),
    )
    firms = firm_members.groupBy("group").agg(
        canonical_record["id"].alias("firm_id"),
        canonical_record["record_name"].alias("firm_name"),
        F.count("*").alias("firm_records"),
    )
    is_singleton = (F.col("firm_records") == 1) & ~F.col("matched_by").eqNullSafe(
        "ambiguous"
    )

    def apply_match_defaults(
        column: str,
        no_name_value: object,
        singleton_value: object,
        same_name_value: object,
    ) -> Column:
        matched_value = F.coalesce(column, F.lit(same_name_value))
        return (
            F.when(F.isnull("name"), no_name_value)
            .when(is_singleton, singleton_value)
            .otherwise(matched_value)
            .alias(column)
        )

    return join_dimensions(
        firm_members, {"group": firms}, spread_by=["record_id"]
    ).select(
        "record_type",
        "record_id",
        "record_name",
        "firm_id",
        "firm_name",
        "firm_records",
        apply_match_defaults("matched_by", "no_name", "nothing", "same_name"),
        F.coalesce("booked_deals", F.lit(0)).alias("booked_deals"),
        apply_match_defaults(
            "score", 0.0, SOLE_CANDIDATE_CONFIDENCE, NAME_CONFIDENCE["same_name"]
        ),
    )


def firm_directory(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per resolved firm with its record counts, won and sale amounts, and minimum match ``score``."""
    inputs = open_inputs(spark, source)

    def sum_amount_by_record(df: DataFrame, key_col: str) -> DataFrame:
        return df.groupBy(F.col(key_col).alias("record_id")).agg(
            total("amount").alias("amount")
        )

    amounts_by_type = {
        "company": sum_amount_by_record(
            read_won_deals(inputs, rules, "amount"), "company_id"
        ),
        "customer": sum_amount_by_record(
            read_sales(inputs, rules, "customer_key", "amount"), "customer_key"
        ),
    }
    is_company = F.col("record_type") == "company"
    return (
        customer_company_resolution(spark, inputs, rules)
        .join(
            union_with_label("record_type", amounts_by_type),
            ["record_type", "record_id"],
            "left",
        )
        .groupBy("firm_id", "firm_name")
        .agg(
            F.count_if(is_company).alias("companies"),
            F.count_if(~is_company).alias("customers"),
            total_or_zero(F.when(is_company, F.col("amount"))).alias("won_amount"),
            total_or_zero(F.when(~is_company, F.col("amount"))).alias("sale_amount"),
            F.min("score").alias("score"),
        )
    )
