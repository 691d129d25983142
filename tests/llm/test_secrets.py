"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelbook.llm.key_formats import key_kind
from funnelbook.llm.queries import secret_scan
from funnelbook.llm.secrets import PATTERN_KINDS, SECRET_DETECTORS, find_secrets
from funnelbook.llm.spans import detect_spans
from tests.llm.support import documents
from tests.support import physical_plan, collect_sorted_rows


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    width = (len(content).bit_length() + 7) // 8
    length = (
        bytes([len(content)])
        if len(content) < 128
        else bytes([128 + width]) + len(content).to_bytes(width)
    )
    return bytes([tag]) + length + content


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_fields(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def pem(data: bytes) -> str:
    return "\n".join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        RANDOM_BYTES[:signature_bytes],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RANDOM_BYTES = random.Random(0).randbytes(300)
P, Q = 2**521 - 1, 2**607 - 1
OID = encode_der(6, b"\x2b\x65\x70")
KEYS = {
    "rsa_private_key": encode_der(48, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13)),
    "dsa_private_key": encode_der(48, integers(0, P, Q, 2, 3, 5)),
    "ec_private_key": encode_der(
        48, integers(1), encode_der(4, RANDOM_BYTES[:48]), encode_der(160, OID)
    ),
    "pkcs8_private_key": encode_der(
        48,
        integers(0),
        encode_der(48, OID),
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_private_key": encode_der(
        48,
        encode_der(48, OID, encode_der(48, encode_der(4, b"salt"))),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_fields(RANDOM_BYTES[:51], RANDOM_BYTES[:136]),
}
RSA = KEYS["rsa_private_key"]


def scan(text: str) -> list[tuple]:
    return detect_spans(pa.array([text]), SECRET_DETECTORS)[0]


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scan(text)
        if kind not in PATTERN_KINDS
    ]


def reference_regex_scan(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


ENCODINGS = {
    "pem": pem,
    "pem in json": lambda key: pem(key).replace("\n", "\\n"),
    "base64": b64,
    "url-safe": lambda key: base64.urlsafe_b64encode(key).decode().rstrip("="),
    "hex": lambda key: key.hex().upper(),
    "base64 of pem": lambda key: b64(pem(key).encode()),
    "hex of base64": lambda key: b64(key).encode().hex(),
}


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_detects_keys_in_every_encoding(encoding):
    for kind, key in KEYS.items():
        encoded = ENCODINGS[encoding](key)
        assert find_validated_secrets(f"clé 😀 {encoded} fin") == [(kind, encoded)]


@pytest.mark.parametrize("indent", ["", "    ", "\t"])
@pytest.mark.parametrize(
    ("encoded", "width"), [(b64(RSA), 76), (RSA.hex(), 60)], ids=["base64", "hex"]
)
def test_detects_line_wrapped_keys_without_pem_headers(encoded, width, indent):
    lines = f"\n{indent}".join(textwrap.wrap(encoded, width))
    assert find_validated_secrets(f"key:\n{indent}{lines}\nthanks") == [
        ("rsa_private_key", lines)
    ]


@pytest.mark.parametrize("encoding", ["base64", "url-safe", "hex", "base64 of pem"])
def test_detects_prefixed_keys(encoding):
    for kind, key in KEYS.items():
        encoded = ENCODINGS[encoding](key)
        assert find_validated_secrets(f"use sk_live_{encoded}.") == [
            (kind, f"sk_live_{encoded}")
        ]
        assert find_validated_secrets(f"https://example.org/MIME/v-30/{encoded}?x") == [
            (kind, f"org/MIME/v-30/{encoded}")
        ]
        assert find_validated_secrets(f"sk_live_{ENCODINGS[encoding](key[:-1])}") == []


@pytest.mark.parametrize(
    "data",
    [
        RANDOM_BYTES,
        RSA[:-1],
        RSA + b"\0",
        encode_der(48, integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13)),
        encode_der(48, encode_der(48, OID), encode_der(3, RANDOM_BYTES[:65])),
        encode_der(
            48, integers(0), encode_der(48, OID[:-1]), encode_der(4, RANDOM_BYTES[:64])
        ),
    ],
    ids=[
        "noise",
        "cut",
        "trailing byte",
        "wrong modulus",
        "public key",
        "inner length",
    ],
)
def test_ignores_malformed_and_public_keys(data):
    assert find_validated_secrets(f"{pem(data)} {b64(data)} {data.hex()}") == []


def test_jwt_algorithm_must_match_signature_length():
    for valid_jwt in make_jwt({"alg": "HS256", "typ": "JWT"}, 32), make_jwt(
        {"kid": "a", "alg": "RS256"}, 256
    ):
        assert find_validated_secrets(f"Bearer {valid_jwt}.") == [
            ("signed_token", valid_jwt)
        ]
    for invalid_jwt in (
        make_jwt({"alg": "HS256"}, 40),
        make_jwt({"typ": "JWT"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
    ):
        assert find_validated_secrets(invalid_jwt) == []


@given(st.binary(max_size=40))
def test_key_parser_handles_arbitrary_bytes(data):
    for prefix in b"\x30", b"\x30" + bytes([len(data)]), b"openssh-key-v1\0":
        assert key_kind(prefix + data) in (None, *KEYS)


FRAGMENTS = [
    "ToKen",
    "toKen",
    "api_key",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "X7" * 4,
    "0af" * 6,
    "é",
    "\n",
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_scan_matches_reference_regexes(text):
    assert scan(text) == reference_regex_scan(text)


def test_handles_edge_case_rows(spark):
    long_text = "A" * 1_000_000 + " -----BEGIN X-----" * 1_000 + " passwd=12345678"
    rows = [
        (None, "token=abcdefgh"),
        (1, None),
        (2, ""),
        (3, "token=short"),
        (3, "token=short"),
        (4, long_text),
    ]
    result = find_secrets(documents(spark, rows))
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "size(spans)", "right(text, 11)")
    ) == [
        (None, 1, "[ASSIGN]"),
        (1, 0, ""),
        (2, 0, ""),
        (3, 0, "token=short"),
        (3, 0, "token=short"),
        (4, 1, "-- [ASSIGN]"),
    ]
    assert "Exchange" not in physical_plan(result)
    assert find_secrets(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_scan(spark, data_dir):
    expected = []
    for row in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist():
        spans = reference_regex_scan(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_sorted_rows(secret_scan(spark, str(data_dir / "sf0.01"))) == sorted(
        expected
    )
