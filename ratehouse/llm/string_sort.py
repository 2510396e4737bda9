"""Multikey quicksort of byte strings, and longest common prefix (LCP) lengths of adjacent rows."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratehouse.llm.arrays import concat_ranges


def build_sort_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Convert slices of ``data`` to zero-padded rows of big-endian 8-byte keys."""
    width = 8 * max(-(-int(lengths.max(initial=0)) // 8), 1)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.arange(width) < lengths[:, None]
    return rows.view(">u8")


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the row sort order, using the three-way method of Bentley and Sedgewick (1997).

    Each partition is split on one key into rows below, equal to and above a random pivot. Only the
    equal rows advance to their next key. All partitions at a recursion level are split together.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        partition_id = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[positions]
        key = keys[rows, depths[partition_id]]
        pivot = keys[order[starts + rng.integers(sizes)], depths][partition_id]
        subpartition_id = 3 * partition_id + (key >= pivot) + (key > pivot)
        order[positions] = rows[np.argsort(subpartition_id, kind="stable")]
        counts = np.bincount(subpartition_id, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(counts, axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes that each row shares with the next."""
    rows = keys.view(np.uint8)
    differs = rows[1:] != rows[:-1]
    return np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
