"""A vectorized byte-level BPE tokenizer for Spark tasks, with a cache of encoded words."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ratehouse.llm import arrays
from ratehouse.llm.frames import broadcast_object
from ratehouse.llm.words import WHITESPACE

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_BYTES = 32 << 20
REMEMBERED_BATCHES = 200
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE
    )
    return broadcast_object(spark, ByteBpe(file.read_text(encoding="utf-8")))


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` plus the byte positions where splitting cannot affect tokens.

    A split is safe where ASCII whitespace follows a character that is definitely not whitespace,
    and where a period or comma follows a letter from a to z.
    """
    candidates = np.flatnonzero(data <= 0x20)
    prev_bytes = data[candidates - 1]
    splits = candidates[
        np.isin(data[candidates], list(WHITESPACE)) & (prev_bytes > 0x20)
    ]
    is_unsafe = (data[splits - 1] >= 0x80) & np.isin(
        data[np.maximum(splits - 2, 0)], _MULTIBYTE_WHITESPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - ord("a") < 26
    )
    is_boundary[splits[~is_unsafe]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ByteBpe:
    """A tokenizer that matches ``tokenizers`` with no added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        if not _splits_on_whitespace(json.loads(tokenizer_json)):
            raise ValueError(
                "Only byte-level BPE without a normaliser or prefix space will do."
            )
        self._definition = tokenizer_json
        self._remembered: list[tuple[pa.Array, pa.Array]] = []

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A Spark task has one core, so the library's threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return tokenizer

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token, indexed by token id."""
        # Vocabulary files map printable Latin-1 bytes to themselves and the rest to code points 256+.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), start=256)
        )
        added_tokens = self._library.get_added_tokens_decoder()
        vocabulary = self._library.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            raw_bytes = (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )
            tokens[token_id] = raw_bytes
        return pa.array(tokens, pa.binary())

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return np.diff(arrays.flatten_strings(self.token_bytes)[1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the flattened token ids and each text's offset."""
        data, offsets = arrays.flatten_strings(texts)
        word_bounds = find_word_boundaries(data, offsets)
        words = arrays.build_binary_array(data, word_bounds).dictionary_encode()
        ids, id_bounds = arrays.flatten_strings(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return ids.view(np.int32), id_bounds[np.searchsorted(word_bounds, offsets)] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token id lists. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        is_known = (ids >= 0) & (ids < len(self.token_bytes))
        data, token_bounds = arrays.flatten_strings(
            self.token_bytes.take(ids[is_known])
        )
        texts = arrays.build_binary_array(
            data, token_bounds[arrays.lengths_to_offsets(is_known)[offsets]]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids packed as bytes, using the cache where possible."""
        cached_words = pa.chunked_array(
            [words for words, _ in self._remembered], pa.binary()
        )
        cached_ids = pa.chunked_array([ids for _, ids in self._remembered], pa.binary())
        input_indices = pc.index_in(cached_words, distinct_words)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self._ask_library(new_words)
        self._remembered.append((new_words, new_ids))
        if (
            cached_words.nbytes + cached_ids.nbytes > REMEMBERED_BYTES
            or cached_words.num_chunks > REMEMBERED_BATCHES
        ):
            # Frequent words tend to be cached first, so evict the newer half when the cache is full.
            del self._remembered[len(self._remembered) // 2 :]
        word_ids = pa.concat_arrays(
            [*cached_ids.filter(input_indices.is_valid()).chunks, new_ids]
        )
        return word_ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Encode words with ``tokenizers``, concatenating them only across safe word boundaries."""
        data, offsets = arrays.flatten_strings(words)
        outer_offsets = offsets[[0, -1]]
        is_split = ~np.isin(offsets, find_word_boundaries(data, outer_offsets))
        is_split[::64] = is_split[-1] = True
        segments = (
            arrays.build_binary_array(data, offsets[is_split])
            .cast(pa.string())
            .to_pylist()
        )
        ids: list[int] = []
        for segment in segments:
            ids += self._library.encode_batch_fast([segment], add_special_tokens=False)[
                0
            ].ids
        tokens = np.array(ids, np.int32)
        token_starts = arrays.lengths_to_offsets(self.token_lengths[tokens])
        return arrays.build_binary_array(
            tokens, 4 * np.searchsorted(token_starts, offsets)
        )


def _splits_on_whitespace(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )
