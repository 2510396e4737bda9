"""Patched frame-of-reference (PFOR) compression of unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A 128-value block holds:

- a header: the block's minimum, the bit width, the number of exceptions and their size;
- the low ``width`` bits of each value minus the minimum, as ``width`` bit planes of 16 bytes;
- for each exception (a value that needs more bits), its index in the block and then its high bits.
"""

import numpy as np

from ratehouse.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def pack(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Pack full blocks, each at the smallest bit width that fits ``percentile`` of its values.

    Returns the packed bytes and the byte offsets of the blocks.
    """
    blocks = values.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    rank = max(int(np.ceil(BLOCK_SIZE * percentile / 100)), 1) - 1
    headers["width"] = width = _bit_length(sorted_deltas[:, rank])
    headers["high_bytes"] = (_bit_length(sorted_deltas[:, -1]) - width + 7) // 8
    high_bits = deltas >> headers["width"][:, None]
    block_ids, positions = np.nonzero(high_bits)
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))

    patch_bytes = headers["exceptions"].astype(np.int64) * (1 + headers["high_bytes"])
    offsets = lengths_to_offsets(
        HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * width + patch_bytes
    )
    starts = offsets[:-1]
    data = np.zeros(offsets[-1], np.uint8)
    data[_get_header_byte_indices(starts)] = headers.view(np.uint8).reshape(
        -1, HEADER_DTYPE.itemsize
    )
    for bit in range(width.max(initial=0)):
        planes = np.packbits((deltas & np.uint32(1 << bit)) != 0, axis=1)
        data[_get_plane_byte_indices(starts[width > bit], bit)] = planes[width > bit]
    patches = high_bits[block_ids, positions].astype(np.uint64) << 8 | positions.astype(
        np.uint64
    )
    byte_indices, byte_mask = _get_patch_byte_indices(starts, headers)
    data[byte_indices] = patches.astype("<u8").view(np.uint8).reshape(-1, 8)[byte_mask]
    return data, offsets


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data``."""
    headers = data[_get_header_byte_indices(starts)].reshape(-1).view(HEADER_DTYPE)
    width = headers["width"]
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bit in range(width.max(initial=0)):
        planes = np.zeros((len(starts), _BIT_PLANE_BYTES), np.uint8)
        planes[width > bit] = data[_get_plane_byte_indices(starts[width > bit], bit)]
        deltas |= np.unpackbits(planes, axis=1) * np.uint32(1 << bit)
    byte_indices, byte_mask = _get_patch_byte_indices(starts, headers)
    patches = np.zeros(byte_mask.shape, np.uint8)
    patches[byte_mask] = data[byte_indices]
    patches = patches.reshape(-1).view("<u8")
    block_ids = np.repeat(np.arange(len(starts)), headers["exceptions"])
    deltas[block_ids, patches & 0xFF] |= (patches >> 8 << width[block_ids]).astype(
        np.uint32
    )
    return (deltas + headers["minimum"][:, None]).reshape(-1)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _get_header_byte_indices(starts: np.ndarray) -> np.ndarray:
    return starts[:, None] + np.arange(HEADER_DTYPE.itemsize)


def _get_plane_byte_indices(starts: np.ndarray, bit: int) -> np.ndarray:
    return starts[:, None] + (
        HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * bit + np.arange(_BIT_PLANE_BYTES)
    )


def _get_patch_byte_indices(
    starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exception lists' byte indices and a mask of each 8-byte patch's stored bytes."""
    num_patches = headers["exceptions"].astype(np.int64)
    patch_size = 1 + headers["high_bytes"]
    patch_starts = (
        starts
        + HEADER_DTYPE.itemsize
        + _BIT_PLANE_BYTES * headers["width"].astype(np.int64)
    )
    return (
        concat_ranges(patch_starts, num_patches * patch_size),
        np.arange(8) < np.repeat(patch_size, num_patches)[:, None],
    )
