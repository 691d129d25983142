"""Finds clusters of near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. Documents with the same shingle set collapse into one node, so exact duplicates add no further cost.
2. Each chunk of a node's signature is indexed under every allowed error mask. All pairs within the distance
   threshold then share a bucket, and so a neighbourhood (:mod:`funnelbook.llm.neighbourhoods`).
3. Each node is compared with its leader. Neighbourhoods that remain skewed are split by rare shingles
   (:mod:`funnelbook.llm.rare_shingles`), and the pairs that are still unconnected are compared in tiles.
4. Candidate pairs that pass the distance and size filters are verified on their full shingle sets. For that, nodes
   with the same leader are packed into verification blocks of bounded size, and a set is shuffled once to each block
   pair in which it has candidates. The column ``home`` holds a node's block and ``far`` that of its candidates.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.llm.arrays import (
    slice_batches,
    flat,
    to_list_array,
    lists_to_matrix,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_group,
)
from funnelbook.llm.corpus import (
    ROW_KEY,
    doc_id,
    row_key,
    repartition_by_keys,
    store,
    row_struct,
    valid_utf8_text,
)
from funnelbook.llm.minhash import SignatureScheme, pairwise_distances, hash_shingles
from funnelbook.llm.neighbourhoods import (
    TILE_KEY,
    in_tiles,
    build_neighbourhoods,
    assign_node_ids,
    filter_colliding_entries,
    tile_pairs,
    propagate_component_min,
)
from funnelbook.llm.rare_shingles import split_skewed_neighbourhoods

BLOCK_ROWS = 128

_SHINGLES_PER_ROW = 512
_PAIRS_PER_BATCH = 200_000


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, scheme: SignatureScheme
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = hash_shingles(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        signatures = to_list_array(
            scheme.chunks * np.arange(len(offsets)),
            scheme.sign(shingles, offsets).ravel(),
        )
        sketch_cols = {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "signature": signatures,
        }
        yield pa.record_batch({"document": batch["document"], **sketch_cols})


def _build_index_entries(nodes: DataFrame, scheme: SignatureScheme) -> DataFrame:
    chunks = repartition_by_keys(nodes, "node").select(
        "node", F.posexplode("signature").alias("place", "chunk")
    )
    masked = chunks.withColumn(
        "mask", F.explode(F.lit(scheme.error_masks()).cast("array<long>"))
    )
    key = F.xxhash64("place", "mask", F.col("chunk").bitwiseAND(F.col("mask")))
    return masked.select(key.alias("key"), "node", F.lit(True).alias("resident"))


def _build_shingle_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Compute and materialise the ``shingles`` of each ``node`` in ``members``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = hash_shingles(batch["text"], width)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": to_list_array(offsets, shingles.view(np.int64)),
                }
            )

    texts = docs.select(*row_key(), valid_utf8_text()).join(
        members.select(*ROW_KEY, "node"), ROW_KEY
    )
    return store(
        texts.select("node", "text")
        .distinct()
        .mapInArrow(shingle_batches, "node long, shingles array<long>")
    )


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    weighted_rows = F.sum(F.greatest(F.col("n_shingles") / _SHINGLES_PER_ROW, F.lit(1)))
    block_counts = store(
        members.groupBy("leader").agg(F.ceil(weighted_rows / block_rows).alias("homes"))
    )
    block_id = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "homes"))
    return store(
        members.join(block_counts, "leader").withColumn("home", block_id).drop("homes")
    )


def _signature_distance(signature: str, other: str, scheme: SignatureScheme) -> Column:
    def count_mismatches(chunk_xor: Column) -> Column:
        symbols = (
            F.shiftright(chunk_xor, 8 * symbol).bitwiseAND(255)
            for symbol in range(scheme.chunk_symbols)
        )
        return sum((symbol != 0).cast("int") for symbol in symbols)

    chunk_xors = F.zip_with(signature, other, lambda a, b: a.bitwiseXOR(b))
    return F.aggregate(
        chunk_xors, F.lit(0), lambda acc, chunk_xor: acc + count_mismatches(chunk_xor)
    )


def _find_leader_candidates(members: DataFrame, scheme: SignatureScheme) -> DataFrame:
    leaders = members.selectExpr(
        "node AS leader", "home AS far", "signature AS leading"
    )
    candidates = members.filter("node != leader").join(leaders, "leader")
    candidates = candidates.filter(
        _signature_distance("signature", "leading", scheme) <= scheme.max_distance
    )
    endpoints = "struct(node, home, far, array(leader)), struct(leader AS node, far AS home, home AS far, array())"
    return candidates.selectExpr(f"inline(array({endpoints}))").toDF(
        "node", "home", "far", "partners"
    )


def _is_similar(
    overlaps: np.ndarray, size_sums: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Check which pairs of sets meet the Jaccard threshold, given their intersection sizes and summed set sizes."""
    return (
        overlaps * similarity.denominator
        >= (size_sums - overlaps) * similarity.numerator
    )


def _find_tile_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int, similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs as adjacency lists.

    A pair is listed under its lower node id. The higher one gets a row only so that its set reaches the block pair.
    """

    def to_adjacency_lists(
        batch: pa.RecordBatch, pairs: list[np.ndarray]
    ) -> list[pa.RecordBatch]:
        nodes = batch["node"].to_numpy()
        blocks = batch["home"].to_numpy()
        endpoints = np.concatenate(pairs)
        src = endpoints.ravel()
        dst = endpoints[:, ::-1].ravel()
        partner = pa.array(nodes[dst], mask=nodes[dst] < nodes[src])
        table = pa.table(
            {
                "node": nodes[src],
                "home": blocks[src],
                "far": blocks[dst],
                "partner": partner,
            }
        )
        adjacency = table.group_by(
            ["node", "home", "far"], use_threads=False
        ).aggregate([("partner", "distinct")])
        return adjacency.rename_columns({"partner_distinct": "partners"}).to_batches()

    for batch, offsets in rebatch_by_group(batches, *TILE_KEY):
        signatures, pairs, n_buffered = lists_to_matrix(batch["signature"]), [], 0
        sizes = batch["n_shingles"].to_numpy()
        overlap_bounds = batch["shareable"].to_numpy()
        for rows, columns, pair_mask in tile_pairs(batch, offsets):
            max_overlap = np.minimum(
                overlap_bounds[rows, None], overlap_bounds[None, columns]
            )
            pair_mask &= _is_similar(
                max_overlap, sizes[rows, None] + sizes[None, columns], similarity
            )
            is_candidate = pair_mask & (
                pairwise_distances(signatures[rows], signatures[columns])
                <= max_distance
            )
            pairs.append(np.argwhere(is_candidate) + (rows.start, columns.start))
            if (n_buffered := n_buffered + len(pairs[-1])) > _PAIRS_PER_BATCH:
                yield from to_adjacency_lists(batch, pairs)
                pairs, n_buffered = [], 0
        if n_buffered:
            yield from to_adjacency_lists(batch, pairs)


def _verify_block_pair(
    block_pair: pa.RecordBatch, similarity: Fraction
) -> Iterator[tuple[int, int]]:
    """Verify the candidates of one block pair by exact Jaccard similarity, skipping those already connected."""
    nodes = block_pair["node"].to_numpy()
    shingles, offsets = flat(block_pair["shingles"])
    shingles = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    partners, partner_offsets = flat(block_pair["partners"])
    partners = np.searchsorted(nodes, partners)
    labels = block_pair["group"].to_numpy().copy()
    in_row_set = np.zeros(len(shingles), dtype=bool)
    for row in np.flatnonzero(np.diff(partner_offsets)):
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        candidates = partners[partner_offsets[row] : partner_offsets[row + 1]]
        candidates = candidates[labels[candidates] != labels[row]]
        in_row_set[row_shingles] = True
        hits = in_row_set[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_row_set[row_shingles] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for other in candidates[
            _is_similar(overlaps, sizes[row] + sizes[candidates], similarity)
        ]:
            if labels[other] != labels[row]:
                labels[labels == labels[other]] = labels[row]
                yield nodes[row], nodes[other]


def _confirmed(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return verified edges (``node``, ``partner``) that form the same components as all similar candidate pairs."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "meeting"):
            block_pairs = (
                batch[start:stop] for start, stop in pairwise(offsets.tolist())
            )
            edges = [
                edge
                for block_pair in block_pairs
                for edge in _verify_block_pair(block_pair, similarity)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "partner"]
            )

    block_pair = F.xxhash64(F.least("home", "far"), F.greatest("home", "far")).alias(
        "meeting"
    )
    partners = F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners")
    candidate_sets = (
        candidates.groupBy(block_pair, "node").agg(partners).join(shingle_sets, "node")
    )
    ordered = repartition_by_keys(candidate_sets, "meeting").sortWithinPartitions(
        "meeting", "node"
    )
    return ordered.mapInArrow(verify_batches, "node long, partner long")


def _find_edges(
    docs: DataFrame,
    nodes: DataFrame,
    width: int,
    similarity: Fraction,
    scheme: SignatureScheme,
    block_rows: int,
) -> DataFrame:
    node_attrs = nodes.select(
        "node", "signature", "n_shingles", "first.key_id", "first.key_hash"
    )
    members = store(
        build_neighbourhoods(
            filter_colliding_entries(_build_index_entries(nodes, scheme))
        ).join(node_attrs, "node")
    )
    members = _assign_blocks(members, block_rows)
    shingle_sets = _build_shingle_sets(docs, members, width)

    singleton_groups = shingle_sets.withColumn("group", F.col("node"))
    leader_edges = store(
        _confirmed(
            _find_leader_candidates(members, scheme), singleton_groups, similarity
        )
    )
    grouped = members.join(leader_edges, "node", "left").withColumn(
        "group", F.coalesce("partner", "node")
    )
    grouped = store(
        grouped.select(
            "node", "hubs", "visits", "group", "home", "signature", "n_shingles"
        )
    )
    candidates = (
        in_tiles(
            split_skewed_neighbourhoods(grouped, shingle_sets, similarity, block_rows),
            block_rows,
        )
        .withColumn("shareable", F.expr("if(hub < 0, n_common, n_shingles)"))
        .drop("hubs", "visits")
        .mapInArrow(
            partial(
                _find_tile_candidates,
                max_distance=scheme.max_distance,
                similarity=similarity,
            ),
            "node long, home long, far long, partners array<long>",
        )
    )
    return leader_edges.union(
        _confirmed(
            candidates, shingle_sets.join(grouped["node", "group"], "node"), similarity
        )
    )


def _find_components(
    docs: DataFrame,
    similarity: float,
    width: int,
    scheme: SignatureScheme | None,
    block_rows: int,
) -> DataFrame:
    """Return each row's ``document`` key, its ``n_shingles`` and the ``first`` document of its connected component."""
    scheme = scheme or SignatureScheme.for_similarity(similarity)
    doc_key = F.struct(doc_id().isNull().alias("no_id"), *row_key()).alias("document")
    rows = docs.select(doc_key, valid_utf8_text())
    schema = (
        "document struct<no_id: boolean, key_id: long, key_hash: long>, "
        "n_shingles long, digest binary, signature array<long>"
    )
    sketches = store(
        rows.mapInArrow(partial(_compute_sketches, width=width, scheme=scheme), schema)
    )
    non_empty_docs = sketches.filter("n_shingles > 0")
    first_doc_aggs = [
        F.min_by(name, "document").alias(name) for name in ("signature", "n_shingles")
    ]
    nodes = assign_node_ids(
        non_empty_docs.groupBy("digest").agg(
            F.min("document").alias("first"), *first_doc_aggs
        )
    )
    edges = _find_edges(
        docs,
        nodes,
        width,
        Fraction(similarity).limit_denominator(10**6),
        scheme,
        block_rows,
    )
    representatives = propagate_component_min(
        nodes.select("node", "digest", "first"), edges
    )
    empty_docs = sketches.filter("n_shingles = 0").selectExpr(
        "document", "n_shingles", "document AS first"
    )
    return (
        non_empty_docs.join(representatives, "digest")
        .select("document", "n_shingles", "first")
        .union(empty_docs)
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    scheme: SignatureScheme | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents match if the Jaccard similarity of their shingle sets is at least ``similarity``. ``component_id`` is the
    minimum id in the connected component, and a row is ``kept`` if it has that id, so duplicate rows get the same
    result. ``component_id`` is null only if all ids in the component are. A null text, or one without words, matches
    nothing.

    Args:
        scheme: Defaults to one with a false negative rate below 1 in 10,000 for pairs exactly at the threshold.
        block_rows: The number of nodes on each side of a block comparison. It does not affect the result.
    """

    def extract_id(key_col: str) -> Column:
        return F.when(~F.col(f"{key_col}.no_id"), F.col(f"{key_col}.key_id"))

    return _find_components(docs, similarity, shingle_words, scheme, block_rows).select(
        extract_id("document").alias("doc_id"),
        "n_shingles",
        extract_id("first").alias("component_id"),
        extract_id("document").eqNullSafe(extract_id("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    scheme: SignatureScheme | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicates`.

    The row with the minimum id is kept. Ties are broken by a hash of the text and then by the other columns. Rows
    without words are all kept, except that rows with the same id and text are always deduplicated.
    """
    components = _find_components(docs, similarity, shingle_words, scheme, BLOCK_ROWS)
    key_counts = (
        components.selectExpr("document.*", "document = first AS kept")
        .groupBy(*ROW_KEY, "kept")
        .count()
    )
    duplicate_keys = store(key_counts.filter("NOT kept OR count > 1"))
    rows = docs.select(row_struct(), *row_key())
    unique_rows = rows.join(duplicate_keys, ROW_KEY, "left_anti").select("row.*")
    tied_keys = duplicate_keys.filter("kept")
    if tied_keys.isEmpty():
        return unique_rows
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(F.to_json(F.col("row").dropFields("text")))
    )
    deduplicated = (
        rows.join(tied_keys, ROW_KEY, "left_semi")
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return unique_rows.union(deduplicated.select("row.*"))
