"""Splits skewed neighbourhoods of similar, mostly non-duplicate texts by prefix filtering on their rarest shingles.

Pages generated from one template have similar signatures whether or not they are near-duplicates, so the index alone
would make every pair a candidate. Under a global shingle order, two sets with similarity t must share a shingle within
the first 1 - t of the larger set and the first (1 - t) / (1 + t) of the smaller (Xiao, Wang, Lin and Yu, 2008). With
the rarest shingles first, those prefixes hold page-specific content, and the template only produces candidate pairs
if it could meet the threshold by itself. No matching pair is lost.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.llm.corpus import repartition_by_keys, store
from funnelbook.llm.neighbourhoods import (
    neighbourhood_sizes,
    build_neighbourhoods,
    filter_colliding_entries,
)


def _prefix_length(overlap: Fraction) -> Column:
    """Return how many shared shingles, rarest first, are needed to find any match covering ``overlap`` of the set."""
    min_overlap_sql = f"(n_shingles * {overlap.numerator} + {overlap.denominator - 1}) div {overlap.denominator}"
    return F.expr(f"int(greatest(n_common - {min_overlap_sql} + 1, 0))")


def _build_prefixes(shingle_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Materialise each node's count of shingles shared with any other node, and the ``rarest`` of those shingles."""
    shingles = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS n_shingles", "explode(shingles) AS key"
    )
    shared = store(shingles.groupBy("key").count().filter("count > 1"))
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "key")))["key"].alias(
        "rarest"
    )
    ranked = (
        shingles.join(shared, "key")
        .groupBy("node", "n_shingles")
        .agg(F.count("*").alias("n_common"), by_rarity)
    )
    return store(
        ranked.withColumn("rarest", F.slice("rarest", 1, _prefix_length(similarity)))
    )


def split_skewed_neighbourhoods(
    members: DataFrame, shingle_sets: DataFrame, similarity: Fraction, max_non_core: int
) -> DataFrame:
    """Reassign the members of skewed neighbourhoods to new ones that group nodes with overlapping prefixes.

    The new hubs have negative ids. The shingle overlap of two nodes in one of them is bounded by the ``n_common`` of
    either. Reassigned nodes remain in their other neighbourhoods only through ``visits``, since they do not need to
    be compared with each other again.

    Args:
        members: A materialised DataFrame with ``node``, ``hubs``, ``visits``, ``group`` and ``n_shingles``.
        shingle_sets: The ``shingles`` of each ``node``.
        max_non_core: A neighbourhood is skewed if more than this many nodes are outside its largest group.
    """
    skewed = store(
        neighbourhood_sizes(members)
        .filter(F.col("rows") - F.col("core.rows") > max_non_core)
        .select("hub")
    )
    if skewed.isEmpty():
        return members.withColumn("n_common", F.col("n_shingles"))
    skewed_memberships = members.select("node", F.explode("hubs").alias("hub")).join(
        skewed, "hub"
    )
    skewed_nodes = store(
        skewed_memberships.groupBy("node").agg(F.collect_list("hub").alias("crowds"))
    )

    prefixes = _build_prefixes(
        repartition_by_keys(
            shingle_sets.join(skewed_nodes, "node", "left_semi"), "node"
        ),
        similarity,
    )
    entries = prefixes.select(
        "node", "n_shingles", "n_common", F.posexplode("rarest").alias("place", "key")
    )
    in_index_prefix = (
        F.col("place") < _prefix_length(2 * similarity / (1 + similarity))
    ).alias("resident")
    regrouped = build_neighbourhoods(
        filter_colliding_entries(entries.select("key", "node", in_index_prefix))
    )

    def to_negative_ids(name: str) -> Column:
        return F.coalesce(F.transform(f"new_{name}", lambda hub: -hub - 1), F.array())

    updates = {
        "hubs": to_negative_ids("hubs"),
        "visits": F.concat(F.array_except("hubs", "crowds"), to_negative_ids("visits")),
    }
    return store(
        members.join(skewed_nodes, "node", "left")
        .join(prefixes["node", "n_common"], "node", "left")
        .join(
            regrouped.selectExpr("node", "hubs AS new_hubs", "visits AS new_visits"),
            "node",
            "left",
        )
        .withColumns(
            {
                name: F.when(F.isnull("crowds"), F.col(name)).otherwise(expr)
                for name, expr in updates.items()
            }
        )
        .select(*members.columns, "n_common")
    )
