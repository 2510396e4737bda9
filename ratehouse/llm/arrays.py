"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Array operations use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20
# Chunk size at which 64-bit values and their temporaries stay in the CPU cache between operations.
CACHED_VALUES = 1 << 14


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row from equal-length unsigned integer columns."""
    columns = list(columns)
    hashes = np.full(np.shape(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for start in range(0, len(hashes), CACHED_VALUES):
        chunk = slice(start, start + CACHED_VALUES)
        for column in columns:
            hashes[chunk] = splitmix64(hashes[chunk] + column[chunk])
    return hashes


def argsort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of 64-bit hashes and the sorted hashes.

    A value sort is much faster than an argsort, so the indices are packed into the low bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order := order.view(np.int64))
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return order.take(fixup_order), sorted_hashes.take(fixup_order)
    return order, sorted_hashes


def argsort_columns(*columns: np.ndarray) -> np.ndarray:
    """Return stable sort indices for signed integer columns, most significant column first."""
    bit_widths = [(int(c.max()) - int(c.min())).bit_length() for c in columns if len(c)]
    if not 0 < sum(bit_widths) < 64:
        return np.lexsort(columns[::-1])
    packed_keys = np.zeros(len(columns[0]), np.int64)
    for column, bit_width in zip(columns, bit_widths):
        packed_keys <<= bit_width
        packed_keys |= column - np.int64(column.min())
    return argsort_hashes(packed_keys.view(np.uint64) << 64 - sum(bit_widths))[0]


def find_first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each 64-bit integer.

    Uses a hash table instead of sorting. Collisions are resolved by recursively rehashing.
    """
    values, table_bits = (
        values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
        len(values).bit_length(),
    )
    slots = (values >> 64 - table_bits).view(np.int64)
    table = np.full(1 << table_bits, len(values), np.min_scalar_type(len(values)))
    np.minimum.at(table, slots, np.arange(len(values), dtype=table.dtype))
    first_indices = table.take(slots).astype(np.int64)
    if len(collisions := np.flatnonzero(values.take(first_indices) != values)):
        first_indices[collisions] = collisions.take(
            find_first_occurrences(splitmix64(values.take(collisions)))
        )
    return first_indices


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize 64-bit integers, returning each distinct value's first index and each row's code."""
    first_indices = find_first_occurrences(values)
    unique_indices = np.flatnonzero(first_indices == np.arange(len(first_indices)))
    codes = np.empty(len(first_indices), np.int64)
    codes[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, codes.take(first_indices)


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totaling at most ``max_size``; oversized rows get their own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` bytes without splitting any text."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by a numeric ``key`` so that no key spans two batches."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending_batches, batch[:last_group_start]])
            pending_batches = []
        pending_batches.append(batch[last_group_start:])
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings and the string offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from equal-length NumPy or Arrow arrays."""
    return pa.record_batch(fields).to_struct_array()
