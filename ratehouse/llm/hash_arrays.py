"""Read-only maps from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

Each map is hash-partitioned into shards that one task can sort in memory. A shard has four arrays:

directory   start offset of each slot's keys; the slot is taken from the key's upper 32 bits;
keys        sorted within each slot, and truncated to the lower 32 bits unless ``whole_keys`` is set;
codes       each key's row index in the palette, using the smallest integer type that fits;
palette     the distinct rows of counts (dictionary encoding).

This uses five to seven bytes per key. With truncated keys, the false positive rate for lookups of
absent keys is at most one in 300 million.

A file contains any number of shards, followed by a table of array offsets and the shard count. All
shards are searched in one vectorized pass, so lookup cost does not depend on the number of shards.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from ratehouse.llm import arrays
from ratehouse.llm.task_files import memory_map_file, new_file

KEYS_PER_SLOT = 12
_ARRAY_NAMES = ("directory", "keys", "codes", "palette")
# Array offsets are measured from the start of the file, in units of that array's item size.
_LAYOUT_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in (*_ARRAY_NAMES, "slots", "fullest_slot", "key_bytes", "code_bytes")
    ]
)


@contextmanager
def writing_shards(
    uri: str, *, whole_keys: bool
) -> Iterator[Callable[[np.ndarray, np.ndarray], None]]:
    """Yield a function that appends distinct keys and their counts to the file as a new shard."""
    layouts = []

    def write_array(values: np.ndarray) -> int:
        offset = stream.tell() // values.itemsize
        stream.write(values.tobytes() + bytes(-values.nbytes % 8))
        return offset

    def add_shard(keys: np.ndarray, counts: np.ndarray) -> None:
        directory, stored_keys, codes, _ = shard_arrays = _build_shard_arrays(
            keys, counts, whole_keys
        )
        sizes = (
            len(directory) - 1,
            np.diff(directory).max(),
            stored_keys.itemsize,
            codes.itemsize,
        )
        layouts.append((*map(write_array, shard_arrays), *sizes))

    with new_file(uri) as stream:
        yield add_shard
        write_array(np.array(layouts, _LAYOUT_DTYPE))
        write_array(np.array([len(layouts)], "<i8"))


class ShardFile:
    """A memory-mapped shard file. Pages load on demand and are shared by an executor's workers."""

    def __init__(self, uri: str, num_columns: int) -> None:
        data = np.frombuffer(memory_map_file(uri), np.uint8)
        self._ints = data.view("<i4")
        self._longs = data.view("<i8")
        self._layout = data[-8 - self._longs[-1] * _LAYOUT_DTYPE.itemsize : -8].view(
            _LAYOUT_DTYPE
        )
        self._keys = data.view(f"<u{self._layout['key_bytes'][0]}")
        self._columns = np.arange(num_columns)
        self._search_steps = int(self._layout["fullest_slot"].max()).bit_length()

    def find(
        self, shards: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys that are found and their positions within their shards."""
        slot = self._of(shards, "directory") + _get_slot_indices(
            keys, self._of(shards, "slots")
        )
        keys_offset = self._of(shards, "keys")
        first = keys_offset + self._ints.take(slot)
        last = keys_offset - 1 + self._ints[1:].take(slot)
        position = first.copy()
        lookup_keys = keys.astype(self._keys.dtype)
        for step in reversed(range(self._search_steps)):
            probe = np.minimum(position + (1 << step), last)
            position += (self._keys.take(probe) <= lookup_keys) * (1 << step)
        position = np.minimum(position, last)
        found = np.flatnonzero(
            (self._keys.take(position) == lookup_keys) & (first <= last)
        )
        return found, (position - keys_offset).take(found)

    def counts(self, shards: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the row of counts for each shard and position."""
        code_bytes = self._of(shards, "code_bytes")
        byte_offsets = (self._of(shards, "codes") + positions) * code_bytes
        codes = self._ints.take(byte_offsets >> 2) >> ((byte_offsets & 3) << 3)
        row_offsets = self._of(shards, "palette") + (
            codes & (1 << 8 * code_bytes) - 1
        ) * len(self._columns)
        return self._longs.take(row_offsets + self._columns[:, None]).T

    def _of(self, shards: np.ndarray, field: str) -> np.ndarray:
        values = self._layout[field]
        return values if len(values) == 1 else values.take(shards)


def _build_shard_arrays(
    keys: np.ndarray, counts: np.ndarray, whole_keys: bool
) -> tuple[np.ndarray, ...]:
    num_slots = 1 << (len(keys) // KEYS_PER_SLOT).bit_length()
    slot = _get_slot_indices(keys, num_slots)
    stored_keys = keys if whole_keys else keys.astype(np.uint32)
    if whole_keys:
        order = np.lexsort((stored_keys, slot))
    else:
        unused_bits = 33 - num_slots.bit_length()
        order, _ = arrays.argsort_hashes(
            (slot << 32 | stored_keys).view(np.uint64) << unused_bits
        )
    encoded_rows = pa.array(
        arrays.hash_columns(downcast_unsigned(counts.T))
    ).dictionary_encode()
    codes = encoded_rows.indices.to_numpy()
    palette = counts[arrays.find_run_starts(np.maximum.accumulate(codes))].astype(
        np.int64
    )
    directory = arrays.lengths_to_offsets(
        np.bincount(slot, minlength=num_slots)
    ).astype(np.int32)
    return (
        directory,
        stored_keys.take(order),
        downcast_unsigned(codes).take(order),
        palette.ravel(),
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _get_slot_indices(keys: np.ndarray, num_slots: np.ndarray | int) -> np.ndarray:
    return (keys >> 32).view(np.int64) & num_slots - 1
