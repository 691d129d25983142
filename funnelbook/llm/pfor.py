"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Héman, Nes and Boncz, 2006).

A block stores 128 values as deltas from its minimum. Its bit width is the number of bits needed for a chosen
percentile of the deltas; those that do not fit are exceptions, whose high bits are patched in during decoding.

======================  ==========================================================================
Bytes                   Content
======================  ==========================================================================
4                       The minimum, little-endian
1, 1, 1                 The bit width, the number of exceptions, and the patch size in bytes
16 x width              The low bits as bit planes: bit 0 of all 128 deltas, then bit 1, and so on
exceptions              The position of each exception
exceptions x patch      The high bits of each exception, little-endian
======================  ==========================================================================
"""

import math

import numpy as np

from funnelbook.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_VALUES = 128

_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the byte sizes of each block's header, low bits, exception positions and patches."""
    width, n_exceptions, patch_bytes = (
        headers[field].astype(np.int64) for field in _HEADER_DTYPE.names[1:]
    )
    header_bytes = np.full_like(width, _HEADER_DTYPE.itemsize)
    return np.stack(
        [header_bytes, width * _PLANE_BYTES, n_exceptions, n_exceptions * patch_bytes],
        axis=1,
    )


def _byte_section_ids(section_sizes: np.ndarray) -> np.ndarray:
    return np.repeat(
        np.tile(np.arange(4, dtype=np.uint8), len(section_sizes)), section_sizes.ravel()
    )


def _storage_masks(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the bit planes stored for each block and the bytes stored for each patch."""
    plane_mask = np.arange(headers["width"].max(initial=0)) < headers["width"][:, None]
    return (
        plane_mask,
        np.arange(4)
        < np.repeat(headers["patch_bytes"], headers["exceptions"])[:, None],
    )


def pack(values: np.ndarray, percentile: float = 0.9) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the byte size of each block. A partial final block is padded with its last value."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
    blocks = (
        np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_VALUES)
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    headers["width"] = _bit_length(
        np.sort(deltas, axis=1)[:, max(math.ceil(percentile * BLOCK_VALUES) - 1, 0)]
    )
    high_bits = deltas >> headers["width"][:, None]
    exception_indices = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_VALUES, minlength=len(blocks)
    )
    headers["patch_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    plane_mask, patch_mask = _storage_masks(headers)
    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )
    patches = (
        high_bits.ravel()[exception_indices].astype("<u4").view(np.uint8).reshape(-1, 4)
    )

    section_sizes = _section_sizes(headers)
    section_ids = _byte_section_ids(section_sizes)
    data = np.empty(len(section_ids), np.uint8)
    contents = (
        headers.view(np.uint8),
        planes[plane_mask],
        exception_indices % BLOCK_VALUES,
        patches[patch_mask],
    )
    for section_id, content in enumerate(contents):
        data[section_ids == section_id] = content.ravel()
    return data, section_sizes.sum(axis=1)


def unpack(data: np.ndarray, block_sizes: np.ndarray) -> np.ndarray:
    """Decode all values of consecutive blocks, including padding, given their bytes and the byte size of each."""
    headers = data[
        concat_ranges(
            lengths_to_offsets(block_sizes)[:-1],
            np.full(len(block_sizes), _HEADER_DTYPE.itemsize),
        )
    ].view(_HEADER_DTYPE)
    section_sizes = _section_sizes(headers)
    if not np.array_equal(section_sizes.sum(axis=1), block_sizes):
        raise ValueError("the blocks do not have the sizes that the index gives them")
    section_ids = _byte_section_ids(section_sizes)
    plane_mask, patch_mask = _storage_masks(headers)

    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    planes[plane_mask] = data[section_ids == 1].reshape(-1, _PLANE_BYTES)
    deltas = np.zeros((len(headers), BLOCK_VALUES), np.uint32)
    for bit in range(planes.shape[1]):
        deltas |= np.unpackbits(planes[:, bit], axis=1, bitorder="little") << np.uint32(
            bit
        )

    patches = np.zeros(patch_mask.shape, np.uint8)
    patches[patch_mask] = data[section_ids == 3]
    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    deltas[block_indices, data[section_ids == 2]] |= (
        patches.view("<u4").ravel() << headers["width"][block_indices]
    )
    return (deltas + headers["minimum"][:, None]).ravel()
