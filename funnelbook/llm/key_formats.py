"""Identifies private keys and signed tokens by validating the structure of their decoded bytes."""

import base64
import json
import re

# ASN.1 tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_MAX_NESTING_DEPTH = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# JWT signature lengths in bytes, by algorithm (RFC 7518 and 8037). RSA lengths depend on the key size.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{padding}{bits}": range(128, 1025, 64)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, returning empty bytes for invalid input.

    Padding is optional. Whitespace and escaped line breaks are ignored.
    """
    encoded = re.sub(r"\\[nr]|\s", "", text).rstrip("=")
    try:
        return base64.b64decode(
            encoded + "=" * (-len(encoded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def der_size(header: bytes) -> int | None:
    """Return the total size of the DER sequence starting with ``header``, or None if it is not a sequence header."""
    if len(header) < 2 or header[0] != _SEQUENCE:
        return None
    width = header[1] & 0x7F
    return (
        2 + width + (int.from_bytes(header[2 : 2 + width]) if header[1] & 0x80 else 0)
    )


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER into (tag, content) pairs. Raises ValueError if the lengths are inconsistent at any nesting level."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            width = length & 0x7F
            length = int.from_bytes(data[offset : offset + width])
            offset = offset + width
            if length < 0x80:
                raise ValueError("a length is indefinite or not in its shortest form")
        if offset + length > len(data) or depth > _MAX_NESTING_DEPTH:
            raise ValueError("an element does not fit in its parent")
        content = data[offset : offset + length]
        offset = offset + length
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & _DER_CONSTRUCTED_BIT
                    else content
                ),
            )
        )
    return elements


def _classify_der_key(data: bytes) -> str | None:
    try:
        [(_, fields)] = _parse_der_elements(data)
    except ValueError:
        return None
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]

    def has_algorithm_oid(field: int) -> bool:
        return bool(values[field]) and values[field][0][0] == _OID

    if tags[:9] == [_INTEGER] * 9 and values[0] in (b"\0", b"\1"):
        modulus, p, q = (int.from_bytes(values[field]) for field in (1, 4, 5))
        return (
            "rsa_private_key"
            if min(modulus, p, q) > 1 and modulus % (p * q) == 0
            else None
        )
    if tags == [_INTEGER] * 6 and values[0] == b"\0":
        return "dsa_private_key"
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and values[0] == b"\1"
        and 20 <= len(values[1]) <= 72
    ):
        return "ec_private_key"
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
        and values[0] in (b"\0", b"\1")
        and has_algorithm_oid(1)
    ):
        return "pkcs8_private_key"
    if (
        tags == [_SEQUENCE, _OCTETS]
        and has_algorithm_oid(0)
        and values[0][-1][0] == _SEQUENCE
    ):
        return "encrypted_private_key"
    return None


def _is_openssh_key(data: bytes) -> bool:
    """Validate the length-prefixed layout: cipher, KDF, KDF options, a key count of 1, public key and private key."""

    def skip_fields(offset: int, num_fields: int) -> int:
        for _ in range(num_fields):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    count_offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    return data[count_offset : count_offset + 4] == b"\0\0\0\1" and skip_fields(
        count_offset + 4, 2
    ) == len(data)


def key_kind(data: bytes) -> str | None:
    """Return the private key type of ``data``, or None for public keys, certificates and malformed keys."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_private_key" if _is_openssh_key(data) else None
    return _classify_der_key(data) if data[:1] == bytes([_SEQUENCE]) else None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the JWT header is a JSON object whose ``alg`` is consistent with the signature length."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(str(fields.get("alg")), [])
