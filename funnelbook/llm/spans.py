"""Detects and redacts labelled text spans. Offsets are in code points, and end offsets are exclusive."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.llm.corpus import valid_utf8_text

Span = tuple[str, int, int]
Edit = tuple[int, int, str]

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for texts matching the RE2 ``pattern``, so only those are converted to Python strings."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


@dataclass(frozen=True)
class Detector:
    """Finds and classifies the leftmost non-overlapping matches of a pattern.

    Attributes:
        hint: An RE2 prefilter pattern that must occur in every text with an accepted match.
        kind_of: Returns the kind of a match, or a falsy value to reject it. A rejected match is not retried with a
            shorter span.
    """

    pattern: str
    hint: str
    kind_of: Callable[["regex.Match"], str | bool | None]


def detect_spans(texts: pa.Array, detectors: Sequence[Detector]) -> list[list[Span]]:
    """Return the spans of each text, sorted by start offset and then by detector order."""
    spans_by_row = [[] for _ in range(len(texts))]
    for detector in detectors:
        pattern = regex.compile(detector.pattern, regex.ASCII)
        for row, text in prefilter_texts(texts, detector.hint):
            matches = pattern.finditer(text)
            spans_by_row[row] += [
                (kind, *match.span())
                for match in matches
                if (kind := detector.kind_of(match))
            ]
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def merge_overlapping_edits(edits: Iterable[Edit]) -> list[Edit]:
    """Sort (start, end, replacement) edits and merge overlapping ones, keeping the first replacement."""
    merged = []
    for start, end, replacement in sorted(edits):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2])
        else:
            merged.append((start, end, replacement))
    return merged


def replace(text: str, edits: Iterable[Edit]) -> str:
    """Apply (start, end, replacement) edits. All offsets refer to the original ``text``."""
    parts, cursor = [], 0
    for start, end, replacement in merge_overlapping_edits(edits):
        parts += [text[cursor:start], replacement]
        cursor = end
    return "".join([*parts, text[cursor:]])


def placeholder(kind: str) -> str:
    """Return the redaction placeholder for a span kind."""
    return f"[{kind.upper()}]"


def redactions(texts: pa.Array, detectors: Sequence[Detector]) -> list[list[Edit]]:
    """Return the edits that redact the detected spans of each text. An empty text has no edits."""
    return [
        [(start, end, placeholder(kind)) for kind, start, end in spans]
        for spans in detect_spans(texts, detectors)
    ]


def redact(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Redact the detected spans in ``text``. All rows and columns are preserved, and a null text stays null."""

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        edits_by_row = redactions(texts, detectors)
        return pa.array(
            [
                replace(text.as_py(), edits) if edits else None
                for text, edits in zip(texts, edits_by_row)
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(redact_or_null(valid_utf8_text()), "text")
    )


def span_summary(kinds: Sequence[str]) -> list[Column]:
    """Summarise the ``spans`` column: a count for each of ``kinds``, a digest of their spans, and all spans as text."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
