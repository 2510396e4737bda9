"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document, as in a search engine: each row is a segment with the postings
of a few megabytes of text. Segment size therefore bounds the posting list of even the most frequent
word, and neither building nor searching the index requires a shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm import arrays
from ratehouse.llm.frames import (
    KEY_TYPE,
    select_keyed_texts,
    to_utf8_bytes,
    write_table,
)
from ratehouse.llm.words import NON_ALPHANUMERIC, split_words
from ratehouse.scratch import create_scratch_folder

SEGMENT_BYTES = 2 << 20
# ``positions`` holds word positions within the segment as 32-bit integers, grouped by term.
SEGMENT_SCHEMA = (
    f"documents array<struct<key: {KEY_TYPE}, n_words: long>>, "
    "terms array<binary>, frequencies array<int>, positions binary"
)
MATCH_SCHEMA = f"key {KEY_TYPE}, item_id string, start long, end long"
CANDIDATES_AT_ONCE = 250_000


def build_index(docs_df: DataFrame, path: str) -> DataFrame:
    """Write the postings of all documents to a Parquet table of segments, and return it."""
    return write_table(
        select_keyed_texts(docs_df).mapInArrow(_build_segments, SEGMENT_SCHEMA), path
    )


def get_indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return ``key`` and ``n_words`` for every indexed document, without reading postings."""
    return index_df.select(F.inline("documents"))


def find_phrases(
    index_df: DataFrame,
    items_df: DataFrame,
    *,
    window: int,
    slop: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find occurrences of any ``window`` consecutive words of an item (``item_id``, ``text``).

    A shorter item is treated as one phrase, and an item without words matches nothing. Up to
    ``slop`` extra words may appear between a phrase's words, which must stay in order; only minimal
    spans count. Returns ``key``, ``item_id`` as a string, and the word positions ``start`` and
    ``end`` (exclusive) of each maximal span covered by an item's occurrences.

    Items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
    """
    spark = index_df.sparkSession
    items_df = items_df.select(
        F.col("item_id").cast("string"), to_utf8_bytes(items_df["text"]).alias("text")
    )
    items_df = items_df.distinct()
    total_bytes = items_df.selectExpr(
        "sum(length(text) + coalesce(length(item_id), 0))"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    path = f"{create_scratch_folder(spark, 'matches')}/rows"
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        broadcast_items = spark.sparkContext.broadcast(block_df.toArrow())
        block_matches_df = index_df.mapInArrow(
            partial(_search_segments, broadcast_items, window, slop), MATCH_SCHEMA
        )
        matches_df = write_table(block_matches_df, path, "append")
        broadcast_items.destroy()
    return matches_df


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def wrap_in_list(values) -> pa.Array:
        return arrays.build_list_array(values, np.array([0, len(values)]))

    for batch in arrays.split_batches(batches, SEGMENT_BYTES):
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        terms, term_ids = words.numbered()
        postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
        documents = arrays.build_struct_array(
            key=batch["key"], n_words=np.diff(words.offsets)
        )
        yield pa.record_batch(
            {
                "documents": wrap_in_list(documents),
                "terms": wrap_in_list(terms),
                "frequencies": wrap_in_list(np.bincount(term_ids).astype(np.int32)),
                "positions": pa.array([postings.astype("<u4").tobytes()]),
            }
        )


class _Segment:
    """A segment's postings as one sorted array of ``term << 32 | position``."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.keys, lengths = row["documents"].flatten().flatten()
        self.text_starts = arrays.lengths_to_offsets(lengths.to_numpy())
        self.terms = row["terms"].flatten()
        self._frequencies = row["frequencies"].flatten().to_numpy()
        self._list_starts = arrays.lengths_to_offsets(self._frequencies)
        self._positions = np.frombuffer(row["positions"][0].as_py(), "<u4")
        postings = (
            arrays.offsets_to_row_indices(self._list_starts) << 32 | self._positions
        )
        self._postings = np.concatenate([[-(2**62)], postings, [2**62]])

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, positions, "right") - 1

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase id, first and last position of matches. Each phrase is a row of terms."""
        rarest_first = np.argsort(self._frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        for chunk in arrays.iter_bounded_slices(
            self._frequencies[rarest_terms], CANDIDATES_AT_ONCE
        ):
            counts = self._frequencies[rarest_terms[chunk]]
            phrase_ids = np.repeat(np.arange(chunk.start, chunk.stop), counts)
            anchors = self._positions[
                arrays.concat_ranges(self._list_starts[rarest_terms[chunk]], counts)
            ]
            start = anchors - rarest_first[phrase_ids, 0]
            for rank in range(1, phrases.shape[1]):
                offset = rarest_first[phrase_ids, rank]
                expected = start + offset
                within_slop = (
                    self._next(phrases[phrase_ids, offset], expected - slop)
                    <= expected + slop
                )
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]
            for shift in range(slop + 1):
                yield self._shortest_stretches(phrases, phrase_ids, start - shift, slop)

    def _shortest_stretches(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Keep the candidate starts that begin a minimal phrase match within a single document."""
        phrase_length = phrases.shape[1]
        last = first - 1
        for offset in range(phrase_length):
            last = self._next(phrases[phrase_ids, offset], last + 1)
            within_slop = last <= first + offset + slop
            phrase_ids = phrase_ids[within_slop]
            first = first[within_slop]
            last = last[within_slop]
        latest_start = last + 1
        for offset in reversed(range(phrase_length)):
            latest_start = self._previous(phrases[phrase_ids, offset], latest_start - 1)
        is_match = (latest_start == first) & (self.text_at(first) == self.text_at(last))
        return phrase_ids[is_match], first[is_match], last[is_match]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a huge value if none."""
        base = terms << 32
        return self._postings[np.searchsorted(self._postings, base + positions)] - base

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base = terms << 32
        return (
            self._postings[
                np.searchsorted(self._postings, base + positions, "right") - 1
            ]
            - base
        )


def _search_segments(
    shared: Broadcast, window: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, texts = (column.combine_chunks() for column in shared.value.columns)
    words = split_words(texts, NON_ALPHANUMERIC)
    vocabulary, word_ids = words.numbered()
    lengths = np.diff(words.offsets)
    phrase_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
    phrase_starts = arrays.concat_ranges(words.offsets[:-1], phrase_counts)
    item_indices = np.repeat(np.arange(len(lengths)), phrase_counts)
    phrase_lengths = np.minimum(lengths, window)[item_indices]

    for segment in (
        _Segment(b.slice(row, 1)) for b in batches for row in range(len(b))
    ):
        terms = pc.index_in(vocabulary, segment.terms).fill_null(-1)
        terms = terms.to_numpy().astype(np.int64)[word_ids]
        missing_cumsum = arrays.lengths_to_offsets(terms < 0)
        has_all_terms = (
            missing_cumsum[phrase_starts + phrase_lengths]
            == missing_cumsum[phrase_starts]
        )
        # Offset spans by item and leave a gap between documents so they never merge across either.
        starts = ends = np.empty(0, np.int64)
        for phrase_length in np.unique(phrase_lengths[has_all_terms]):
            selected = np.flatnonzero(has_all_terms & (phrase_lengths == phrase_length))
            phrases = terms[phrase_starts[selected, None] + np.arange(phrase_length)]
            for phrase_ids, first, last in segment.occurrences(phrases, slop):
                base = (item_indices[selected[phrase_ids]] << 32) + segment.text_at(
                    first
                )
                starts, ends = arrays.merge_intervals(
                    np.append(starts, base + first), np.append(ends, base + last + 1)
                )
        padded_doc_starts = segment.text_starts + np.arange(len(segment.text_starts))
        doc_indices = (
            np.searchsorted(padded_doc_starts, starts & 0xFFFFFFFF, "right") - 1
        )
        start = (starts & 0xFFFFFFFF) - padded_doc_starts[doc_indices]
        yield pa.record_batch(
            {
                "key": segment.keys.take(doc_indices),
                "item_id": item_ids.take(starts >> 32),
                "start": start,
                "end": start + ends - starts,
            }
        )
