"""Build shingle sets and bottom-k sketches, and compare blocks of them pairwise."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ratehouse.llm import arrays
from ratehouse.llm.words import ngram_hashes, split_words

SKETCH_TYPE = "n_shingles long, fingerprint binary, sketch array<long>"
_MAX_CELLS_PER_CHUNK = 1 << 21
_PAD_VALUE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate similarity threshold and the false negative rate allowed for sketches."""

    shingle_words: int = 5
    percent: int = 80  # minimum Jaccard similarity of the shingle sets
    sketch_size: int = 64
    miss_chance: float = (
        1e-9  # false negative rate at the threshold; lower for more similar pairs
    )

    def tolerated(self) -> int:
        """Return the mismatches allowed in the ``sketch_size`` lowest hashes of a pair's union."""
        size = self.sketch_size
        distance = 1 - self.percent / 100
        tail_prob = 0.0
        for mismatches in range(size, 0, -1):
            tail_prob += (
                math.comb(size, mismatches)
                * distance**mismatches
                * (1 - distance) ** (size - mismatches)
            )
            if tail_prob > self.miss_chance:
                return mismatches
        return 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = split_words(texts)
        hashes, n = words.hashes(), self.shingle_words
        shingles = ngram_hashes(hashes, n)
        sets = []
        for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if stop - start >= n:
                text_shingles = shingles[start : stop - n + 1]
            else:
                text_shingles = ngram_hashes(hashes[start:stop], max(stop - start, 1))
            sets.append(arrays.distinct(text_shingles.view(np.int64)))
        return sets

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit fingerprint and bottom-k sketch of each text's shingle set."""
        sets = self.shingle_sets(texts)
        return arrays.build_struct_array(
            n_shingles=[len(shingles) for shingles in sets],
            fingerprint=[xxhash.xxh3_128_digest(shingles) for shingles in sets],
            sketch=pa.array(
                [shingles[: self.sketch_size] for shingles in sets],
                pa.list_(pa.int64()),
            ),
        )


def intersection_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``."""
    flattened = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*map(arrays.distinct, flattened), assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.int64)
    if not len(common):
        return counts
    coords = []
    for side, values in zip((left, right), flattened):
        column = np.minimum(np.searchsorted(common, values), len(common) - 1)
        is_common = common[column] == values
        coords.append(
            (
                np.repeat(np.arange(len(side)), list(map(len, side)))[is_common],
                column[is_common],
            )
        )
    width = min(len(common), _MAX_CELLS_PER_CHUNK // max(counts.shape) + 1)
    for start in range(0, len(common), width):
        matrices = [np.zeros((height, width), np.float32) for height in counts.shape]
        for matrix, (row, column) in zip(matrices, coords):
            in_chunk = (column >= start) & (column < start + width)
            matrix[row[in_chunk], column[in_chunk] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def pad_sketches(sketches: pa.Array, size: int) -> np.ndarray:
    """Pad sketches into the rows of a matrix for :func:`count_sketch_mismatches`."""
    values, offsets = arrays.flatten_lists(sketches)
    matrix = np.full((len(sketches), size), _PAD_VALUE)
    matrix[np.arange(size) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix


def count_sketch_mismatches(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each pair of rows, count the values of their union's sketch found in only one row.

    The union's sketch is a uniform sample of the union, so this estimates the Jaccard distance.
    """
    size = sketches.shape[1]
    mismatches = np.empty(len(left), np.int64)
    chunk_size = _MAX_CELLS_PER_CHUNK // (8 * size)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        merged = np.sort(
            np.hstack([sketches[left[chunk]], sketches[right[chunk]]]), axis=1
        )
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_sample = (np.cumsum(~is_duplicate, axis=1) <= size) & (merged != _PAD_VALUE)
        mismatches[chunk] = in_sample.sum(axis=1) - 2 * (in_sample & is_duplicate).sum(
            axis=1
        )
    return mismatches
