"""Detects benchmark contamination in training documents using BM25 retrieval and word-overlap verification.

Spark builds an inverted index of the benchmark items (:mod:`funnelbook.llm.item_index`). Each document is split into
overlapping passages twice the length of a part, so a copied part is fully contained in one of them. Each passage is
run as a block-max WAND query. A retrieved item is flagged as leaked based on the fractions of its question and answer
that appear in the document in the same word order.

The index is broadcast in size-bounded shards, with one corpus scan per shard. With a single shard, no documents are
shuffled. With multiple shards, only the keys and matches of matching documents are materialized.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from funnelbook.llm.arrays import (
    map_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from funnelbook.llm.corpus import (
    ROW_KEY,
    doc_id,
    row_key,
    store,
    row_struct,
    valid_utf8_text,
)
from funnelbook.llm.item_index import (
    PART_WORDS,
    LeakRules,
    prepare_benchmark_items,
    build_item_postings,
    tokenize_words,
)
from funnelbook.llm.wand import BlockMaxIndex
from funnelbook.llm.words import Words
from funnelbook.operators.stacking import union_by_name

SHARD_BYTES = 16_000_000

_ARROW_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "leaked": pa.bool_(),
    }
)
_MATCHES_TYPE = from_arrow_type(pa.list_(_ARROW_MATCH_TYPE))

# A term key packs two word IDs into one long. Unigrams use this sentinel as the second ID.
_NO_WORD_ID = 2**31


class _IndexShard:
    """One shard of the index and its tokenized items. Impacts are normalized by their part's threshold."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules) -> None:
        self.items = items.sort_by("item")
        self.rules = rules
        words = Words.of(postings["term"].combine_chunks())
        first_ids, last_ids = (
            words.ids[idx].astype(np.int64)
            for idx in (words.offsets[:-1], words.offsets[1:] - 1)
        )
        keys = first_ids << 32 | np.where(
            np.diff(words.offsets) > 1, last_ids, _NO_WORD_ID
        )
        self.vocabulary, (self.keys, term_ids) = words.vocabulary, np.unique(
            keys, return_inverse=True
        )

        rows = np.searchsorted(
            self.items["item"].to_numpy(), postings["item"].to_numpy()
        )
        parts = np.unique_all(rows << 32 | postings["part"].to_numpy())
        thresholds = postings["threshold"].to_numpy()
        self.part_rows = rows[parts.indices]
        self.thresholds = thresholds[parts.indices]
        self.index = BlockMaxIndex(
            term_ids,
            parts.inverse_indices,
            postings["impact"].to_numpy() / thresholds,
            1,
        )

    def _terms_at(self, words: Words) -> np.ndarray:
        """Return the IDs of the unigram and bigram starting at each word, with -1 for terms not in the index."""
        shard_word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

        def lookup_term_ids(keys: np.ndarray) -> np.ndarray:
            term_ids = np.full(len(keys), -1)
            valid_keys = keys[keys >= 0]
            positions = np.minimum(
                np.searchsorted(self.keys, valid_keys), len(self.keys) - 1
            )
            term_ids[keys >= 0] = np.where(
                self.keys[positions] == valid_keys, positions, -1
            )
            return term_ids

        ids = shard_word_ids[words.ids]
        unigram_ids = lookup_term_ids(shard_word_ids << 32 | _NO_WORD_ID)
        return np.stack(
            [unigram_ids[words.ids], lookup_term_ids(ids << 32 | np.roll(ids, -1))],
            axis=1,
        ).ravel()

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the candidate items retrieved by any passage of each text, with their verification results."""
        words = tokenize_words(texts)
        passage_counts = np.maximum(-(-np.diff(words.offsets) // PART_WORDS) - 1, 1)
        doc_indices = parent_indices(lengths_to_offsets(passage_counts))
        starts = words.offsets[doc_indices] + PART_WORDS * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(starts + 2 * PART_WORDS, words.offsets[doc_indices + 1])
        term_ids = self._terms_at(words)
        indexed = np.flatnonzero(term_ids >= 0)
        first = np.searchsorted(indexed, 2 * starts)
        lengths = np.maximum(np.searchsorted(indexed, 2 * ends - 1) - first, 0)
        queries = Words(
            self.vocabulary,
            term_ids[indexed[concat_ranges(first, lengths)]],
            lengths_to_offsets(lengths),
        ).distinct()

        scores_by_doc = defaultdict(dict)
        for passage, part, score in self.index.search(queries.ids, queries.offsets):
            best_scores = scores_by_doc[doc_indices[passage]]
            row = self.part_rows[part]
            best_scores[row] = max(
                score * self.thresholds[part], best_scores.get(row, 0)
            )
        matches_by_doc = [[] for _ in range(len(texts))]
        for doc_idx, best_scores in scores_by_doc.items():
            tokens = words.vocabulary.take(
                words.ids[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
            ).to_pylist()
            passages = [
                f" {' '.join(tokens[pos : pos + 2 * PART_WORDS])} "
                for pos in range(0, len(tokens), PART_WORDS)
            ]
            for item, score in zip(
                self.items.take(list(best_scores)).to_pylist(), best_scores.values()
            ):
                overlap_result = self.rules.judge(
                    item["question"], item["answer"], passages
                )
                matches_by_doc[doc_idx].append(
                    (item["item_id"], score, *overlap_result)
                )
        return matches_by_doc

    def search(self, column: str) -> Column:
        """Apply :meth:`matches` to a text column as an Arrow UDF."""

        @F.arrow_udf(_MATCHES_TYPE)
        def search(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda batch: pa.array(
                    self.matches(batch), pa.list_(_ARROW_MATCH_TYPE)
                ),
                texts,
            )

        return search(valid_utf8_text(column))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, shard_bytes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``matches``."""
    items = prepare_benchmark_items(benchmark, rules)
    no_matches = F.array().cast(_MATCHES_TYPE)
    if not (
        total_bytes := items.agg(
            F.sum(F.octet_length(F.array_join(F.concat("question", "answer"), " ")))
        ).first()[0]
    ):
        return docs.select(row_struct(), no_matches.alias("matches"))
    postings = build_item_postings(items, rules)
    num_shards = math.ceil(total_bytes / shard_bytes)
    if num_shards == 1:
        matches = _IndexShard(items.toArrow(), postings.toArrow(), rules).search(
            "row.text"
        )
        return docs.select(row_struct()).withColumn("matches", matches)

    shard_matches = []
    for shard in range(num_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
        if len(shard_items := items.where(in_shard).toArrow()):
            matches = _IndexShard(
                shard_items, postings.where(in_shard).toArrow(), rules
            ).search("text")
            shard_matches.append(
                store(docs.select(*row_key(), F.explode(matches).alias("match")))
            )
    matches_by_row = store(
        union_by_name(*shard_matches)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("match").alias("matches"))
    )
    joined = docs.select(row_struct(), *row_key()).join(matches_by_row, ROW_KEY, "left")
    return joined.select("row", F.coalesce("matches", no_matches).alias("matches"))


def _is_contaminated() -> Column:
    return F.array_contains("matches.leaked", True)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leaked ``item_ids`` and all retrieved ``matches`` for each row.

    Every item with at least one word is searched for, so the item 'yes' flags any document containing that word.
    Matching ignores case and punctuation. Null or empty documents and items match nothing. Duplicate items count
    once, and items with a null ID are still detected. An empty benchmark flags no documents.

    Args:
        benchmark: ``item_id`` plus either ``text`` or ``question`` and ``answer``. The last quarter of ``text`` is
            treated as the answer unless the text is short. If the question is missing, the answer is used in its place.
        shard_bytes: Target bytes of item text per index shard. Does not affect the result.
    """
    item_ids = F.sort_array(
        F.array_distinct(F.filter("matches", lambda match: match.leaked)["item_id"])
    )
    return _with_matches(
        docs.select(doc_id(), "text"), benchmark, rules, shard_bytes
    ).select(
        "row.doc_id",
        _is_contaminated().alias("contaminated"),
        item_ids.alias("item_ids"),
        F.sort_array(F.array_distinct("matches")).alias("matches"),
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns and clean duplicates."""
    return (
        _with_matches(docs, benchmark, rules, shard_bytes)
        .where(~_is_contaminated())
        .select("row.*")
    )
