"""BPE encoding and decoding, with token ids reused across duplicate content-defined chunks.

A rolling hash splits texts into chunks, so a passage is chunked the same way wherever it appears.
Spark counts chunks across the corpus, and those shared by several documents are encoded once. A
document's ids are the concatenation of its chunks' ids. Since a chunk boundary may fall inside a
word, the words at each boundary are then re-encoded, expanding outward until the ids stop changing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm import arrays
from ratehouse.llm.byte_bpe import ByteBpe, broadcast_tokenizer, find_word_boundaries
from ratehouse.llm.frames import map_texts, to_utf8_bytes
from ratehouse.llm.words import rolling_hashes

HASH_WINDOW = 16
MEAN_CHUNK, LONGEST_SHARED_CHUNK = 256, 1_024


@dataclass(frozen=True)
class ChunkCodec:
    """A tokenizer with precomputed ids for a corpus's shared chunks. Output is exact for any text."""

    tokenizer: Broadcast
    shared_chunks: (
        Broadcast  # record batch of ``digest``, ``chunk`` and ``ids``, sorted by digest
    )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null gives an empty array; invalid UTF-8 is read as U+FFFD."""
        return map_texts(sanitize_utf8(text), self.encode_texts, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, including special tokens. Null and unknown ids are skipped."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self.decode_lists(id_lists)

        return F.arrow_udf(decode_batch, "string")(ids)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts; the executor-side implementation of :meth:`encode`."""
        bpe = self.tokenizer.value
        shared_chunks = self.shared_chunks.value
        data, offsets = arrays.flatten_strings(texts)
        chunk_bounds = find_chunk_boundaries(data, offsets)
        chunks = arrays.build_binary_array(data, chunk_bounds).dictionary_encode()
        ids = (
            _encode_chunks(bpe, shared_chunks, chunks.dictionary)
            .take(chunks.indices)
            .flatten()
            .to_numpy()
        )
        word_bounds = find_word_boundaries(data, offsets)
        ids, token_starts = _reencode_chunk_boundaries(
            bpe, arrays.build_binary_array(data, word_bounds), ids, chunk_bounds
        )
        return arrays.build_list_array(ids, np.searchsorted(token_starts, offsets))

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of id lists; the executor-side implementation of :meth:`decode`."""
        ids, offsets = arrays.flatten_lists(id_lists)
        return self.tokenizer.value.decode(ids.fill_null(-1).to_numpy(), offsets)


def fit_codec(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    max_shared_chunks: int = 20_000,
) -> ChunkCodec:
    """Build a codec by counting chunks across all documents and encoding each shared chunk once.

    ``max_shared_chunks`` limits the broadcast size; the chunks that save the most work are selected.
    Any other chunk is encoded once per batch that contains it, with the same result.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts_df = docs.select(sanitize_utf8(docs["text"]).alias("text"))
    top_chunks_df = (
        texts_df.mapInArrow(_count_chunks, "digest long, size long, copies long")
        .groupBy("digest", "size")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .orderBy(F.expr("(copies - 1) * size").desc(), "digest")
        .limit(max_shared_chunks)
    )
    top_digests = top_chunks_df.toArrow()["digest"].to_numpy()

    def encode_batch(chunks: pa.Array) -> pa.Array:
        return arrays.build_list_array(*tokenizer.value.encode(chunks))

    shared_chunks = (
        texts_df.mapInArrow(
            partial(_filter_chunks, top_digests), "digest long, chunk binary"
        )
        .distinct()
        .withColumn("ids", map_texts(F.col("chunk"), encode_batch, "array<int>"))
        .toArrow()
        .sort_by("digest")
    )
    batch = pa.record_batch(
        {
            name: shared_chunks[name].combine_chunks()
            for name in shared_chunks.column_names
        }
    )
    return ChunkCodec(tokenizer, sc.broadcast(batch))


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, replacing existing columns with those names."""
    encoded_df = docs.withColumn(
        "token_ids", fit_codec(docs, tokenizer_path).encode(docs["text"])
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def sanitize_utf8(text: Column) -> Column:
    """Convert text to the non-null, valid UTF-8 bytes that the tokenizer requires."""
    return to_utf8_bytes(F.make_valid_utf8(text.cast("string")))


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` plus each character start that follows a low rolling hash."""
    is_below_threshold = rolling_hashes(data[:-1], HASH_WINDOW) < 2**32 // MEAN_CHUNK
    cut_points = np.flatnonzero(is_below_threshold) + HASH_WINDOW
    return arrays.distinct(
        np.append(offsets, cut_points[(data[cut_points] & 0xC0) != 0x80])
    )


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, chunks.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(chunks)).view(np.int64)


def _iter_distinct_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        data, offsets = arrays.flatten_strings(batch["text"])
        value_counts = arrays.build_binary_array(
            data, find_chunk_boundaries(data, offsets)
        ).value_counts()
        chunks, counts = value_counts.flatten()
        sizes = np.diff(arrays.flatten_strings(chunks)[1])
        columns = {
            "digest": _hash_chunks(chunks),
            "chunk": chunks,
            "size": sizes,
            "copies": counts,
        }
        yield pa.record_batch(columns).filter(sizes <= LONGEST_SHARED_CHUNK)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunks in _iter_distinct_chunks(batches):
        yield chunks.drop_columns("chunk")


def _filter_chunks(
    wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunks in _iter_distinct_chunks(batches):
        yield chunks.select(["digest", "chunk"]).filter(
            np.isin(chunks["digest"], wanted)
        )


def _encode_chunks(
    bpe: ByteBpe, shared_chunks: pa.RecordBatch, chunks: pa.Array
) -> pa.Array:
    """Return the token ids of distinct chunks, looking up shared chunks and encoding the rest."""
    candidates = shared_chunks.take(
        pc.index_in(_hash_chunks(chunks), shared_chunks["digest"])
    )
    is_shared = (
        pc.equal(candidates["chunk"], chunks)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    new_ids = arrays.build_list_array(*bpe.encode(chunks.filter(~is_shared)))
    indices = np.where(
        is_shared, len(new_ids) + np.arange(len(chunks)), np.cumsum(~is_shared) - 1
    )
    return pa.concat_arrays([new_ids, candidates["ids"].cast(new_ids.type)]).take(
        indices
    )


def _reencode_chunk_boundaries(
    bpe: ByteBpe, words: pa.Array, ids: np.ndarray, chunk_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Re-encode the word at each chunk boundary, then neighbors of changed words, until stable.

    Returns the final token ids and the starting byte offset of each token.
    """
    word_bounds = arrays.flatten_strings(words)[1]

    def scatter_to_byte_offsets(tokens: np.ndarray) -> np.ndarray:
        starts = arrays.lengths_to_offsets(bpe.token_lengths[tokens])
        scattered = np.full(starts[-1], -1, np.int32)
        scattered[starts[:-1]] = tokens
        return scattered

    ids_by_offset = scatter_to_byte_offsets(ids)
    pending_words = arrays.distinct(
        np.searchsorted(word_bounds, chunk_bounds[:-1], "right") - 1
    )
    while len(pending_words):
        sizes = word_bounds[pending_words + 1] - word_bounds[pending_words]
        byte_offsets = arrays.concat_ranges(word_bounds[pending_words], sizes)
        reencoded = scatter_to_byte_offsets(bpe.encode(words.take(pending_words))[0])
        changed_words = np.repeat(pending_words, sizes)[
            ids_by_offset[byte_offsets] != reencoded
        ]
        ids_by_offset[byte_offsets] = reencoded
        pending_words = arrays.distinct(
            np.clip(np.append(changed_words - 1, changed_words + 1), 0, len(words) - 1)
        )
    token_starts = np.flatnonzero(ids_by_offset >= 0)
    return ids_by_offset[token_starts], token_starts
