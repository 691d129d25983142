"""Partitions hash index buckets into bounded units of work, and resolves the edges found into connected components.

Similar items share many buckets, so comparing bucket by bucket would evaluate each pair many times. Instead each bucket
is assigned to its best-connected member, its *hub*, and the buckets of one hub form one *neighbourhood*. Two nodes that
share a bucket therefore share a neighbourhood. The best-connected hub of a node is its *leader*.

Callers first compare each node with only its leader, which merges a cluster of near-duplicates into one *group* at
linear cost. Only cross-group pairs remain, and those are compared in *tiles* of two blocks of bounded size. Within a
neighbourhood a node is either indexed (``resident``) or probe-only (``visitor``). Two probe-only nodes are not compared.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.llm.corpus import repartition_by_keys, store
from funnelbook.operators.components import connected_components

TILE_KEY = ("hub", "row_block", "column_block")
BLOCK_ROWS = 512

# Flags in the low bits of a block id. Two blocks that share a flag have no pairs to compare.
_OF_VISITORS, _OF_CORE, _KINDS = 1, 2, 4


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique, non-negative ``node`` id to each row and materialise the result."""
    return store(df.withColumn("node", F.monotonically_increasing_id()))


def filter_colliding_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets that have multiple entries, at least one of them indexed, and add the bucket ``size``.

    Here and below, aggregates are materialised before being joined back, so that AQE can split a skewed bucket.

    Args:
        entries: ``key``, ``node`` and ``resident``, which is false for a node that only probes the bucket.
    """
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("size"), F.bool_or("resident").alias("inhabited")
    )
    return entries.join(
        store(buckets.filter("size > 1 AND inhabited").select("key", "size")), "key"
    )


def build_neighbourhoods(colliding_entries: DataFrame) -> DataFrame:
    """Return the ``leader`` and neighbourhoods of each ``node`` from :func:`filter_colliding_entries`.

    ``hubs`` lists the neighbourhoods in which the node is indexed, and ``visits`` those that it only probes.
    """
    hub_priority = F.struct(
        F.sum("size").alias("reach"), F.bit_xor("key").alias("tie"), "node"
    ).alias("standing")
    members = store(
        colliding_entries.groupBy("node").agg(
            hub_priority, F.collect_list(F.struct("key", "resident")).alias("entries")
        )
    )
    entries = members.select("node", "standing", F.inline("entries"))
    hubs = store(entries.groupBy("key").agg(F.max("standing").alias("hub")))
    indexed_hubs = F.collect_set(F.when(F.col("resident"), F.col("hub.node")))
    probed_hubs = F.array_except(F.collect_set("hub.node"), indexed_hubs).alias(
        "visits"
    )
    node_aggs = [
        F.max("hub")["node"].alias("leader"),
        indexed_hubs.alias("hubs"),
        probed_hubs,
    ]
    return entries.join(hubs, "key").groupBy("node").agg(*node_aggs)


def _explode_memberships(members: DataFrame) -> DataFrame:
    exploded_hubs = F.posexplode(F.concat("hubs", "visits")).alias("place", "hub")
    memberships = members.select(
        "node", "group", F.size("hubs").alias("homes"), exploded_hubs
    )
    return memberships.selectExpr("node", "group", "hub", "place >= homes AS visitor")


def neighbourhood_sizes(members: DataFrame) -> DataFrame:
    """Count the ``rows`` and ``visitors`` per ``hub``. The ``core`` struct holds the counts of its largest ``group``."""
    counts = [F.count("*").alias("rows"), F.count_if("visitor").alias("visitors")]
    totals = [F.sum(name).alias(name) for name in ("rows", "visitors")]
    largest_group = F.max(F.struct("rows", "group", "visitors")).alias("core")
    return (
        _explode_memberships(members)
        .groupBy("hub", "group")
        .agg(*counts)
        .groupBy("hub")
        .agg(*totals, largest_group)
    )


def _plan_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Return the number of ``blocks`` of each kind for every neighbourhood that still has pairs to compare.

    ``core`` is the largest group if the neighbourhood is split into multiple blocks, and null otherwise.
    """
    non_core_probes = F.col("visitors") - F.col("core.visitors")
    non_core_indexed = F.col("rows") - F.col("core.rows") - non_core_probes
    rows_by_kind = [
        non_core_indexed,
        non_core_probes,
        F.col("core.rows") - F.col("core.visitors"),
        F.col("core.visitors"),
    ]
    needs_split = F.col("rows") > block_rows
    block_counts = F.array(*(F.ceil(rows / block_rows) for rows in rows_by_kind))
    unresolved = neighbourhood_sizes(members).filter(
        "rows > core.rows AND rows > visitors"
    )
    return unresolved.select(
        "hub",
        F.when(needs_split, F.col("core.group")).alias("core"),
        F.when(needs_split, block_counts).otherwise(F.lit([1])).alias("blocks"),
    )


def in_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each member to its tiles, and sort each partition by :data:`TILE_KEY` for :func:`tile_pairs`.

    In a large neighbourhood, the largest group and the probe-only nodes each get separate blocks. No tile pairs two
    blocks of that group, or two probe-only blocks.

    Args:
        members: A materialised DataFrame of ``node``, ``hubs``, ``visits``, ``group`` and any columns the comparison needs.
    """
    in_core = (F.col("group") == F.col("core")).cast("int")
    kind = F.coalesce(
        _OF_CORE * in_core + _OF_VISITORS * F.col("visitor").cast("int"), F.lit(0)
    )
    block_id = _KINDS * F.pmod(F.xxhash64("node"), F.get("blocks", kind)) + kind

    def list_blocks_to_compare(n_blocks: Column, other_kind: Column) -> Column:
        block_ids = F.sequence(
            other_kind, _KINDS * (n_blocks - 1) + other_kind, F.lit(_KINDS)
        )
        return F.when(
            (n_blocks > 0) & (kind.bitwiseAND(other_kind) == 0), block_ids
        ).otherwise(F.array())

    other_blocks = F.explode(
        F.flatten(F.transform("blocks", list_blocks_to_compare))
    ).alias("other")
    memberships = _explode_memberships(members).join(
        store(_plan_blocks(members, block_rows)), "hub"
    )
    replicated = memberships.select(
        "hub", "node", "visitor", block_id.alias("block"), other_blocks
    )
    tiles = replicated.withColumns(
        {
            "row_block": F.least("block", "other"),
            "column_block": F.greatest("block", "other"),
        }
    )
    return repartition_by_keys(
        tiles.drop("other").join(members, "node"), *TILE_KEY
    ).sortWithinPartitions(*TILE_KEY, "block")


def tile_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the row slice, column slice and boolean mask of pairs to compare for each tile that has such pairs."""
    group = batch["group"].to_numpy()
    is_probe = batch["visitor"].to_numpy(zero_copy_only=False)
    is_row = batch["block"].to_numpy() == batch["row_block"].to_numpy()
    is_diagonal = batch["row_block"].to_numpy() == batch["column_block"].to_numpy()
    for start, stop in pairwise(offsets.tolist()):
        rows = slice(start, start + np.count_nonzero(is_row[start:stop]))
        columns = rows if is_diagonal[start] else slice(rows.stop, stop)
        is_cross_group = (np.less if is_diagonal[start] else np.not_equal)(
            group[rows, None], group[None, columns]
        )
        if (
            pair_mask := is_cross_group
            & ~(is_probe[rows, None] & is_probe[None, columns])
        ).any():
            yield rows, columns, pair_mask


def propagate_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``first`` with the minimum over its connected component in ``edges``."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = store(labelled.withColumn("component", F.coalesce("component", "node")))
    component_mins = store(
        labelled.groupBy("component").agg(F.min("first").alias("first"))
    )
    return labelled.drop("first").join(component_mins, "component").drop("component")
