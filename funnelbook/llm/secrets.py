"""Detects credentials in text using pattern matching and structural validation.

Matches of three patterns are reported directly. PEM blocks, base64 and hex runs, and JWT-like tokens are only
candidates: each is decoded and reported only if it parses as a private key or signed token, or contains one under
another layer of encoding. The scan runs in a single pass with no shuffle.
"""

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.llm.corpus import doc_id, valid_utf8_text
from funnelbook.llm.key_formats import (
    der_size,
    decode_base64,
    is_signed_token,
    key_kind,
)
from funnelbook.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    Detector,
    detect_spans,
    placeholder,
    replace,
)

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

_PATTERN_DETECTORS = (
    Detector(
        _ASSIGNMENT_PATTERN,
        _ASSIGNMENT_PATTERN,
        lambda match: len(match[2]) >= 8 and "assign",
    ),
    Detector("AKIA[A-Z0-9]{12,}", "AKIA", lambda match: "access"),
    Detector("[0-9a-f]{32,}", "[0-9a-f]{32}", lambda match: "hex"),
)


def _classify_decoded(*payloads: bytes) -> str | None:
    """Return the kind of the first payload that is a key, or else of a validated secret in the first ASCII payload."""
    if kind := next(filter(None, map(key_kind, payloads)), None):
        return kind
    if text := next(
        (data.decode() for data in payloads if data and data.isascii()), None
    ):
        [nested_spans] = detect_spans(pa.array([text]), _STRUCTURE_DETECTORS)
        return nested_spans[0][0] if nested_spans else None
    return None


def _decode_hex_or_base64(encoded: str) -> bytes:
    hex_match = regex.fullmatch(r"(?:0x)?((?:[0-9A-Fa-f]{2}\s*)++)", encoded)
    return bytes.fromhex(hex_match[1]) if hex_match else decode_base64(encoded)


# Candidate patterns: a PEM block, a long base64 or hex run, a line-wrapped run, and a three-part JWT.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_PEM_PATTERN = r"-----BEGIN [A-Z0-9 ]++-----(?P<armoured>[A-Za-z0-9+/=\s\\]++)-----END [A-Z0-9 ]++-----"
_BASE64_RUN_PATTERN = _BASE64_CHAR + "{62,}+={0,2}"
_WRAPPED_BASE64_PATTERN = rf"(?<!{_BASE64_CHAR})(?:{_BASE64_CHAR}{{60,80}}\r?\n[\x20\t]*+)++(?:{_BASE64_CHAR}++={{0,2}})?"
_JWT_PATTERN = r"(?<![\w-])(e[wy][\w-]{10,}+)\.[\w-]*+\.([\w-]{43,}+)"

# Matches the base64 or hex prefix of a DER sequence, OpenSSH key or PEM block after a separator within a run.
_EMBEDDED_KEY_START_PATTERN = (
    r"(?<=[/_-])(?:M[C-I]|b3BlbnNz|LS0tLS1C|30[2-8]|6[Ff]7065|2[Dd]2[Dd])"
)


def _classify_encoded(match: "regex.Match") -> str | None:
    """Classify a PEM block or encoded run. Any prefix before the key, such as a URL path, is included in the span."""
    encoded = match["armoured"] or match[0]
    starts = [
        0,
        *(
            key_match.start()
            for key_match in regex.finditer(_EMBEDDED_KEY_START_PATTERN, encoded)
        ),
    ]
    candidates = (
        encoded[start:]
        for start in starts
        if start == 0 or _key_length_fits(encoded, start)
    )
    return next(
        filter(
            None,
            (
                _classify_decoded(_decode_hex_or_base64(candidate))
                for candidate in candidates
            ),
        ),
        None,
    )


def _key_length_fits(encoded: str, start: int) -> bool:
    """Check whether a key at ``start`` could end where the run does. Decodes only the header to keep scans linear."""
    header = _decode_hex_or_base64(encoded[start : start + 8])
    n_chars = len(encoded) - start
    return (
        not (size := der_size(header))
        or n_chars == 2 * size
        or 0 <= 3 * n_chars - 4 * size < 12
    )


def _classify_wrapped(match: "regex.Match") -> str | None:
    """Classify a line-wrapped block with no PEM markers. Its last line may be the first word of the following text."""
    if match["armoured"]:
        return None
    lines = match[0].split()
    return _classify_decoded(
        *(
            _decode_hex_or_base64("".join(block))
            for block in (lines, lines[:-1])
            if len(block) > 1
        )
    )


_STRUCTURE_DETECTORS = (
    Detector(
        f"{_PEM_PATTERN}|{_BASE64_RUN_PATTERN}",
        "-----BEGIN |" + _BASE64_CHAR + "{62}",
        _classify_encoded,
    ),
    Detector(
        f"{_PEM_PATTERN}|{_WRAPPED_BASE64_PATTERN}",
        _BASE64_CHAR + r"{60}\r?\n",
        _classify_wrapped,
    ),
    Detector(
        _JWT_PATTERN,
        r"\.[\w-]{43}",
        lambda match: is_signed_token(match[1], match[2]) and "signed_token",
    ),
)

SECRET_DETECTORS = (*_PATTERN_DETECTORS, *_STRUCTURE_DETECTORS)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the redacted ``text`` for every row, including duplicates.

    Spans are sorted by start offset, and spans of different kinds may overlap. The kinds are :data:`PATTERN_KINDS`,
    'signed_token' and the private key formats. Null or empty text has no spans and is returned as an empty string.
    """

    @F.arrow_udf(f"struct<spans: {SPANS_TYPE}, redacted: string>")
    def scan(texts: pa.Array) -> pa.Array:
        findings = detect_spans(texts, SECRET_DETECTORS)
        redacted = [
            (
                replace(
                    text.as_py(),
                    [(start, end, placeholder(kind)) for kind, start, end in spans],
                )
                if spans
                else None
            )
            for text, spans in zip(texts, findings)
        ]
        columns = [
            pa.array(findings, ARROW_SPANS_TYPE),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "redacted"])

    scanned = docs.select(doc_id(), valid_utf8_text()).withColumn("found", scan("text"))
    return scanned.select(
        "doc_id", "found.spans", F.coalesce("found.redacted", "text").alias("text")
    )
