"""Clusters companies into accounts by shared deal contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.operators.components import connected_components
from funnelbook.operators.joins import join_dimensions
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.workspace import materialize


def account_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of companies linked by shared contacts, identified by their minimum company id.

    Each of a contact's companies is linked to the one with the minimum id. This star graph gives the same components
    as linking all pairs, with only one edge per company for each contact.
    """
    deals = (
        open_inputs(spark, source)
        .read("deals", "company_id", "contact_id")
        .filter("company_id IS NOT NULL")
    )
    deal_counts = materialize(deals.groupBy("company_id", "contact_id").count())
    company_contacts = deal_counts.filter("contact_id IS NOT NULL")
    contact_hubs = company_contacts.groupBy("contact_id").agg(
        F.min("company_id").alias("hub"), F.count("*").alias("companies")
    )
    edges = join_dimensions(
        company_contacts,
        {"contact_id": contact_hubs.filter("companies > 1")},
        spread_by=["company_id"],
    )
    components = connected_components(edges.select("company_id", "hub")).toDF(
        "company_id", "component"
    )

    cluster_members = materialize(
        deal_counts.groupBy("company_id")
        .agg(F.sum("count").alias("deals"))
        .join(components, "company_id", "left")
        .withColumn("component", F.coalesce("component", "company_id"))
    )
    clusters = cluster_members.groupBy("component").agg(
        F.min("company_id").alias("cluster_id"),
        F.count("*").alias("cluster_companies"),
        F.sum("deals").alias("cluster_deals"),
    )
    return join_dimensions(
        cluster_members, {"component": clusters}, spread_by=["company_id"]
    ).select("company_id", "cluster_id", "cluster_companies", "cluster_deals")
