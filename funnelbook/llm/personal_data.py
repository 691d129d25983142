"""Detects and redacts personal data (PII), along with the terms from which it could be inferred after redaction.

E-mail addresses, IP addresses, card numbers and phone numbers are detected by regex and become *protected entities*.
Corpus statistics measure how much a term reveals about an entity (C-sanitisation: Sánchez and Batet, 2016). An entity
in ``n`` of ``N`` documents carries ``log2(N / n)`` bits, and the bits a term discloses are the pointwise mutual
information (PMI) of the two. A term that discloses too much about an entity in the same document is replaced by its
first generalisation that does not, or removed.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.llm.arrays import slice_batches, parent_indices, slice_texts
from funnelbook.llm.corpus import doc_id, store, valid_utf8_text
from funnelbook.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    Detector,
    detect_spans,
    placeholder,
    replace,
)
from funnelbook.llm.words import TERM_CHARACTERS, Words, split_terms, with_stems

PATTERN_KINDS = ("email", "ip", "card", "phone")


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(octet := part.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for part in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


# Matches start at the beginning of a character run or at the end of the previous match, so long runs take linear time.
PII_DETECTORS = (
    Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        "@",
        lambda match: "email",
    ),
    Detector(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]+\.[0-9]",
        lambda match: _is_ip(match[0]) and "ip",
    ),
    Detector(
        r"[0-9](?:[\x20-]?[0-9]++)++",
        r"[0-9]([\x20-]?[0-9]){13}",
        lambda match: _is_card(match[0]) and "card",
    ),
    Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 10 <= len(_extract_digits(match[0])) <= 15 and "phone",
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Configures what is redacted and the disclosure thresholds.

    Attributes:
        max_disclosure: A term is revealing if it discloses at least this fraction of an entity's bits.
        min_support: The minimum number of distinct texts in which a term must co-occur with an entity. The probability
            of the observed co-occurrences arising by chance must also be below one over the number of documents.
        protected_terms: Single lower-case terms, such as a diagnosis, that are protected like the pattern matches.
        taxonomy: Maps a lower-case term to its parent term. A document with a term also counts for all its ancestors.
        stem_length: A longer term missing from the taxonomy is generalised to a prefix of this length plus ``*``.
    """

    max_disclosure: float = 0.9
    min_support: int = 3
    protected_terms: Sequence[str] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    stem_length: int = 3

    def ladders(self, terms: pa.Array) -> pa.ListArray:
        """Return each term's generalisation path: the term itself, followed by increasingly general forms."""
        paths = with_stems(terms, self.stem_length)
        known_indices = pc.indices_nonzero(
            pc.is_in(terms, pa.array(list(self.taxonomy), terms.type))
        ).to_numpy()
        taxonomy_paths = pa.array(
            [self._climb(term) for term in terms.take(known_indices).to_pylist()],
            paths.type,
        )
        path_indices = np.arange(len(terms))
        path_indices[known_indices] = len(terms) + np.arange(len(known_indices))
        return pa.concat_arrays([paths, taxonomy_paths]).take(path_indices)

    def _climb(self, term: str) -> list[str]:
        path = [term]
        while (parent := self.taxonomy.get(path[-1])) and parent not in path:
            path.append(parent)
        return path

    def concepts(self, texts: pa.Array) -> Words:
        """Return the distinct terms of each text together with their generalisations."""
        terms = split_terms(texts).distinct()
        return terms.rewrite(self.ladders(terms.vocabulary)).distinct()

    def protected_spans(self, texts: pa.Array) -> list[list]:
        """Return the spans of the protected entities in each text."""
        spans = detect_spans(texts, PII_DETECTORS)
        if self.protected_terms:
            terms = split_terms(texts)
            protected = set(self.protected_terms)
            is_protected = pc.is_in(
                terms.vocabulary, pa.array(protected, texts.type)
            ).to_numpy(zero_copy_only=False)
            for row in np.unique(
                parent_indices(terms.offsets)[is_protected[terms.ids]]
            ):
                term_spans = _terms_outside_spans(texts[row].as_py(), spans[row])
                spans[row] += [
                    ("listed", start, end)
                    for term, start, end in term_spans
                    if term in protected
                ]
        return spans


def _terms_outside_spans(
    text: str, spans: Sequence[tuple]
) -> list[tuple[str, int, int]]:
    """Return the lower-cased terms of a text with their offsets, excluding those that overlap any of ``spans``."""
    span_mask = bytearray(len(text))
    for _, start, end in spans:
        span_mask[start:end] = b"\1" * (end - start)
    matches = [
        (match[0], *match.span())
        for match in regex.finditer(f"[{TERM_CHARACTERS}]+", text)
    ]
    lowered = pc.utf8_lower(
        pa.array([term for term, _, _ in matches], pa.string())
    ).to_numpy(zero_copy_only=False)
    return [
        (term, start, end)
        for term, (_, start, end) in zip(lowered, matches)
        if 1 not in span_mask[start:end]
    ]


def _entity_key(kind: str, value: str) -> str:
    return f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"


def _detect_pii_batches(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        all_spans = policy.protected_spans(batch["text"])
        batch, all_spans = batch.filter(
            pa.array(map(bool, all_spans), pa.bool_())
        ), list(filter(None, all_spans))
        entities = [
            sorted({_entity_key(kind, text[start:end]) for kind, start, end in spans})
            for text, spans in zip(batch["text"].to_pylist(), all_spans)
        ]
        batch = batch.append_column("spans", pa.array(all_spans, ARROW_SPANS_TYPE))
        yield batch.append_column("entities", pa.array(entities, pa.list_(pa.string())))


def _find_pii_rows(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Materialise the rows containing protected entities, with their ``spans``, ``entities`` and text ``digest``."""
    schema = f"doc_id long, text string, spans {SPANS_TYPE}, entities array<string>"
    pii_rows = texts.mapInArrow(partial(_detect_pii_batches, policy=policy), schema)
    return store(pii_rows.withColumn("digest", F.unhex(F.md5("text"))))


def _count_concepts(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            concepts = policy.concepts(batch["text"])
            yield pa.record_batch(
                {"term": concepts.vocabulary, "rows": np.bincount(concepts.ids)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "term string, rows long"
    )
    return partial_counts.groupBy("term").agg(F.sum("rows").alias("term_rows"))


class _CooccurrenceStats(NamedTuple):
    """Entities, per-text term co-occurrences (``meetings``) and revealing terms, each keyed by ``profile``."""

    entities: DataFrame
    meetings: DataFrame
    revealing: DataFrame


def _count_cooccurrences(
    texts: DataFrame, pii_rows: DataFrame, policy: RedactionPolicy
) -> _CooccurrenceStats:
    """Count the occurrences and co-occurrences of terms and entities.

    Entities that occur in exactly the same texts have the same statistics. They are counted once, as one ``profile``,
    so a duplicated list of addresses does not produce a cross product of its addresses and terms.
    """
    distinct_texts = pii_rows.groupBy("digest").agg(
        F.count("*").alias("rows"), F.first("entities").alias("entities")
    )
    mentions = distinct_texts.select(
        "digest", "rows", F.explode("entities").alias("entity")
    )
    profile = F.struct(
        *(
            F.bit_xor(F.xxhash64("digest", F.lit(half))).alias(f"half{half}")
            for half in (0, 1)
        )
    )
    entity_aggs = [
        profile.alias("profile"),
        F.sum("rows").alias("entity_rows"),
        F.count("*").alias("support"),
    ]
    entities = store(
        mentions.groupBy("entity")
        .agg(*entity_aggs)
        .filter(F.col("support") >= policy.min_support)
    )
    mentions = store(mentions.join(entities, "entity"))

    @F.arrow_udf("array<string>")
    def extract_concepts(text_batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [policy.concepts(chunk).to_arrow() for chunk in slice_texts(text_batch)]
        )

    profiles = mentions.groupBy("digest", "rows").agg(
        F.collect_set(F.struct("profile", "entity_rows")).alias("of")
    )
    supporting_texts = (
        pii_rows.join(profiles, "digest", "left_semi")
        .select("digest", "text")
        .distinct()
    )
    supporting_texts = store(
        supporting_texts.join(profiles, "digest")
        .withColumn("terms", extract_concepts("text"))
        .drop("text")
    )
    cooccurrences = supporting_texts.withColumn("term", F.explode("terms")).select(
        "digest", "rows", "term", F.inline("of")
    )
    pair_counts = (
        cooccurrences.groupBy("profile", "entity_rows", "term")
        .agg(F.sum("rows").alias("shared_rows"), F.count("*").alias("support"))
        .filter(F.col("support") >= policy.min_support)
        .join(store(_count_concepts(texts, policy)), "term")
    )

    n_docs = float(max(texts.count(), 1))
    entity_bits = F.log2(n_docs / F.col("entity_rows"))
    pmi = entity_bits + F.log2(F.col("shared_rows") / F.col("term_rows"))
    is_revealing = (pmi >= policy.max_disclosure * entity_bits) & (
        F.col("support") * pmi > math.log2(n_docs)
    )
    scores = [entity_bits.alias("entity_bits"), pmi.alias("disclosed_bits")]
    return _CooccurrenceStats(
        entities,
        cooccurrences,
        store(pair_counts.filter(is_revealing).select("profile", "term", *scores)),
    )


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return one row per ``entity`` and revealing ``term``, with ``entity_bits`` and ``disclosed_bits``.

    Every row counts towards the probabilities, but duplicate texts count once towards support. A null or empty text
    counts as a document without terms. Ids and other columns are ignored. The result is empty if the input has no
    entities or no rows.
    """
    texts = docs.select(doc_id(), valid_utf8_text())
    stats = _count_cooccurrences(texts, _find_pii_rows(texts, policy), policy)
    return (
        stats.entities.select("profile", "entity")
        .join(stats.revealing, "profile")
        .drop("profile")
    )


def _sanitise_batches(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        all_spans, texts = [], []
        for row in batch.to_pylist():
            spans, revealing = [tuple(span.values()) for span in row["spans"]], set(
                row["revealing"] or ()
            )
            edits = [(start, end, placeholder(kind)) for kind, start, end in spans]
            if revealing:
                paths = policy.ladders(pa.array(revealing, pa.string())).to_pylist()
                replacements = {
                    path[0]: next(
                        (concept for concept in path if concept not in revealing), ""
                    )
                    for path in paths
                }
                for term, start, end in _terms_outside_spans(row["text"], spans):
                    if term in replacements:
                        spans.append(
                            (
                                "generalised" if replacements[term] else "removed",
                                start,
                                end,
                            )
                        )
                        edits.append(
                            (start, end, replacements[term] or placeholder("removed"))
                        )
            all_spans.append(sorted(spans, key=lambda span: span[1]))
            texts.append(replace(row["text"], edits))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "spans": pa.array(all_spans, ARROW_SPANS_TYPE),
                "text": texts,
            }
        )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the sanitised ``text`` for every row.

    Spans are sorted by start offset. Their kinds are :data:`PATTERN_KINDS`, which may overlap, and 'listed',
    'generalised' and 'removed'. Every row counts towards the probabilities, but duplicate texts count once towards
    support, regardless of their ids. A text without protected entities is neither changed nor shuffled; a null text
    is returned as an empty string.
    """

    @F.arrow_udf("boolean")
    def has_no_pii(text_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                not spans
                for chunk in slice_texts(text_batch)
                for spans in policy.protected_spans(chunk)
            ]
        )

    texts = docs.select(doc_id(), valid_utf8_text())
    pii_rows = _find_pii_rows(texts, policy)
    stats = _count_cooccurrences(texts, pii_rows, policy)
    terms_by_text = stats.meetings.join(
        stats.revealing, ["profile", "term"], "left_semi"
    ).groupBy("digest")
    annotated = pii_rows.join(
        store(terms_by_text.agg(F.collect_set("term").alias("revealing"))),
        "digest",
        "left",
    )
    sanitised = annotated.select("doc_id", "text", "spans", "revealing").mapInArrow(
        partial(_sanitise_batches, policy=policy),
        f"doc_id long, spans {SPANS_TYPE}, text string",
    )
    return sanitised.union(
        texts.filter(has_no_pii("text")).select(
            "doc_id", F.array().cast(SPANS_TYPE), "text"
        )
    )
