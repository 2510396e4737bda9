"""Word tokenization, n-gram hashing and minimizer sampling for batches of UTF-8 texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ratehouse.llm.arrays import (
    build_binary_array,
    flatten_strings,
    hash_columns,
    splitmix64,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in one buffer with ASCII letters lowercased."""

    data: bytes  # concatenated texts
    text_starts: np.ndarray  # byte offset of each text in data
    starts: np.ndarray  # byte offset of each word in data
    ends: np.ndarray
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    def __len__(self) -> int:
        return len(self.starts)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = build_binary_array(self.data, bounds).take(
            np.arange(0, 2 * len(self), 2)
        )
        words = words.dictionary_encode()
        return words.dictionary, words.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * np.uint64(0xD1B54A32D192ED03)

        def update_hashes(word_indices: np.ndarray | slice, byte_offset: int) -> None:
            excess_bits = np.maximum(
                8 * (byte_offset + 8 - lengths[word_indices]), 0
            ).view(np.uint64)
            chunk = uint64_view[self.starts[word_indices] + byte_offset] << excess_bits
            hashes[word_indices] = splitmix64(hashes[word_indices] + chunk)

        update_hashes(slice(None), 0)
        long_words = np.flatnonzero(lengths > 8)
        for byte_offset in (8, 16, 24):
            update_hashes(long_words, byte_offset)
            long_words = long_words[lengths[long_words] > byte_offset + 8]
        for word_idx in long_words:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split non-null texts at runs of the ASCII characters in ``separators``."""
    data, bounds = flatten_strings(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowercased.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return TokenizedTexts(
        lowercased, bounds[:-1], starts, ends, np.searchsorted(starts, bounds)
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of each window of ``n`` consecutive values."""
    count = max(len(hashes) - n + 1, 0)
    return hash_columns(hashes[shift : shift + count] for shift in range(n))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit polynomial hash of each ``width``-byte window; ``width`` must be a power of 2."""
    multiplier = 0x9E3779B1
    hashes = (data + np.uint32(1)) * np.uint32(0x85EBCA6B)
    current_width = 1
    while current_width < width:
        hashes = (
            hashes[:-current_width] * np.uint32(multiplier) + hashes[current_width:]
        )
        multiplier = multiplier * multiplier % 2**32
        current_width *= 2
    return hashes


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding ``window``, comparing the low 32 bits.

    The choice depends only on the window's content, so identical windows select the same offset.
    """
    packed_min = hashes.astype(np.uint64)
    packed_min <<= 32
    packed_min |= np.arange(len(hashes), dtype=np.uint32)
    current_width = 1
    while current_width < window:
        step = min(current_width, window - current_width)
        packed_min = np.minimum(packed_min[:-step], packed_min[step:])
        current_width += step
    return packed_min.astype(np.int32)
