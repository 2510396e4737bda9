"""Prefilter seed matches that cannot extend to a passage, before fetching any text for them.

Spurious matches grow faster than the corpus, and most end a word or two past their seed. A one-byte
fingerprint per word (the ``marks`` column) is enough to detect this. The fingerprints around each
run of matches are shuffled to its source document. Equal words have equal fingerprints, so the
comparison finds every nearby word that an alignment could match, and whether the alignment could
extend beyond the context window. A document pair remains a candidate if one of its alignments could
extend, or lies in a region where matchable words, across all sources, are as dense as in a passage.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ratehouse.llm import arrays, seed_matches
from ratehouse.llm.chaining import RESYNC_WORDS
from ratehouse.llm.seed_matches import (
    ANCHOR_DTYPE,
    KEY_DTYPE,
    MATCH_DTYPE,
    MatchLengths,
    assign_key_buckets,
    hash_keys,
)
from ratehouse.llm.words import split_words

# ``marks`` holds the document key followed by one fingerprint byte per word.
FINGERPRINT_SCHEMA = "bucket long, marks binary"
COMPARISON_BATCH_SIZE = 512


def marks(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word fingerprints of each ``text``, with the bucket of its ``key``."""
    for batch in arrays.split_batches(batches):
        words = split_words(batch["text"])
        keys = seed_matches.keys_from_arrow(batch["key"])
        key_positions = words.offsets[:-1].repeat(KEY_DTYPE.itemsize)
        data = np.insert(
            seed_matches.fingerprint_words(words.hashes()),
            key_positions,
            keys.view(np.uint8),
        )
        rows = arrays.build_binary_array(
            data, words.offsets + KEY_DTYPE.itemsize * np.arange(len(keys) + 1)
        )
        yield pa.record_batch(
            {"bucket": np.int64(assign_key_buckets(keys, buckets)), "marks": rows}
        )


def probes(
    lengths: MatchLengths, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build probes: anchors with the fingerprints on either side of their run.

    Takes fingerprints and matches bucketed by target, and yields probes bucketed by source.
    """

    def iter_bucket_probes() -> Iterator[np.ndarray]:
        for targets, parts in groupby(
            _attach_fingerprints(batches, MATCH_DTYPE, lengths), itemgetter(0)
        ):
            matches = seed_matches.concat_records([part for _, part in parts])
            anchors = seed_matches.anchors(lengths.seed, matches)
            probe_records = np.zeros(len(anchors), _build_probe_dtype(lengths))
            probe_records["anchor"] = anchors
            for side, rows in enumerate(
                map(np.flatnonzero, _find_run_boundaries(anchors))
            ):
                probe_records["beside"][rows, side] = targets.beside(
                    anchors.take(rows), side
                )
            yield probe_records

    for probe_records in seed_matches.coalesce_records(iter_bucket_probes()):
        anchors = probe_records["anchor"]
        target_buckets, source_buckets = (
            assign_key_buckets(side["key"], buckets)
            for side in (anchors, anchors["source"])
        )
        # Interior anchors need no source lookup, and would skew a heavily copied source's bucket.
        yield seed_matches.pack_records(
            probe_records,
            np.where(
                np.logical_or(*_find_run_boundaries(anchors)),
                source_buckets,
                target_buckets,
            ),
        )


def verdicts(
    lengths: MatchLengths, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build verdicts: anchors with a bitmask of the context words an alignment could match.

    Takes fingerprints and probes bucketed by source, and yields verdicts bucketed by target.
    """

    def iter_batch_verdicts() -> Iterator[np.ndarray]:
        for sources, probe_records in _attach_fingerprints(
            batches, _build_probe_dtype(lengths), lengths
        ):
            verdict_records = np.zeros(
                len(probe_records), _build_verdict_dtype(lengths)
            )
            verdict_records["anchor"] = probe_records["anchor"]
            for side, rows in enumerate(
                map(np.flatnonzero, _find_run_boundaries(probe_records["anchor"]))
            ):
                boundary_probes = probe_records.take(rows)
                source_context = sources.beside(
                    boundary_probes["anchor"]["source"], side
                )
                matchable, can_extend = _compare_contexts(
                    boundary_probes["beside"][:, side], source_context, lengths.sight
                )
                verdict_records["paired"][rows, side] = np.packbits(matchable, axis=1)
                verdict_records["goes_on"][rows] |= can_extend
            yield verdict_records

    for verdict_records in seed_matches.coalesce_records(iter_batch_verdicts()):
        yield seed_matches.pack_records(
            verdict_records,
            assign_key_buckets(verdict_records["anchor"]["key"], buckets),
        )


def filter_candidate_anchors(
    lengths: MatchLengths, min_identity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield all anchors of the document pairs that pass the filter, given verdicts by target."""
    context_size = _get_context_words(lengths)
    core_length = seed_matches.get_core_length(lengths.seed)
    for verdict_records in seed_matches.unpack_records(
        batches, _build_verdict_dtype(lengths)
    ):
        anchors = verdict_records["anchor"]
        targets, doc_indices = arrays.numbered(hash_keys(anchors["key"]))
        starts = np.int64(anchors["position"]) + context_size
        sizes = anchors["step"] + core_length
        extents = np.zeros(len(targets), np.int64)
        np.maximum.at(extents, doc_indices, starts + sizes + context_size + 1)
        offsets = arrays.lengths_to_offsets(extents)
        starts += offsets.take(doc_indices)
        matchable = np.zeros(offsets[-1], bool)
        matchable[arrays.concat_ranges(starts, sizes)] = True
        for side, (nearest, direction) in enumerate(
            [(starts - 1, -1), (starts + sizes, 1)]
        ):
            set_bits = np.flatnonzero(
                np.unpackbits(verdict_records["paired"][:, side]).view(bool)
            )
            matchable[
                nearest.take(set_bits // context_size)
                + direction * (set_bits % context_size)
            ] = True
        is_candidate = verdict_records["goes_on"] | _is_in_dense_region(
            starts, matchable, offsets, lengths.passage, min_identity
        )
        pair_ids = seed_matches.assign_pair_ids(anchors)
        yield anchors[
            np.bincount(pair_ids[is_candidate], minlength=len(pair_ids)).take(pair_ids)
            > 0
        ]


class _BucketFingerprints:
    """The word fingerprints of the documents in one bucket."""

    def __init__(self, rows: list[bytes], lengths: MatchLengths) -> None:
        context_size = _get_context_words(lengths)
        core_length = seed_matches.get_core_length(lengths.seed)
        self._keys = hash_keys(
            np.frombuffer(
                b"".join(row[: KEY_DTYPE.itemsize] for row in rows), KEY_DTYPE
            )
        )
        fingerprints = [row[KEY_DTYPE.itemsize :] for row in rows]
        self._starts = arrays.lengths_to_offsets(
            [len(doc) + context_size for doc in fingerprints]
        )
        padded = np.frombuffer(
            bytes(context_size).join([b"", *fingerprints, b""]), np.uint8
        )
        windows = sliding_window_view(padded, context_size)
        self._sides = windows[:, ::-1], windows[context_size + core_length :]

    def beside(self, cores: np.ndarray, side: int) -> np.ndarray:
        """Return the fingerprints before (side 0) or after each core, nearest first, zero-padded."""
        doc_indices = arrays.find_first_occurrences(
            np.append(self._keys, hash_keys(cores["key"]))
        )
        return self._sides[side][
            self._starts.take(doc_indices[len(self._keys) :]) + cores["position"]
        ]


def _get_context_words(lengths: MatchLengths) -> int:
    """Return the context size per side: seed length plus lookahead, rounded up to a multiple of 8."""
    return -(-(lengths.seed + lengths.sight) // 8) * 8


def _build_probe_dtype(lengths: MatchLengths) -> np.dtype:
    return np.dtype(
        [("anchor", ANCHOR_DTYPE), ("beside", "u1", (2, _get_context_words(lengths)))]
    )


def _build_verdict_dtype(lengths: MatchLengths) -> np.dtype:
    bitmask_field = ("paired", "u1", (2, _get_context_words(lengths) // 8))
    return np.dtype([("anchor", ANCHOR_DTYPE), bitmask_field, ("goes_on", "?")])


def _find_run_boundaries(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the anchors that start and that end a run of cross-document matches."""
    is_cross_document = ~seed_matches.is_self_match(anchors)
    return is_cross_document & anchors["opens"], is_cross_document & (
        anchors["step"] == 0
    )


def _attach_fingerprints(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, lengths: MatchLengths
) -> Iterator[tuple[_BucketFingerprints, np.ndarray]]:
    """Yield record batches with their bucket's fingerprints, which must come first in each bucket."""
    bucket = None
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        for start, stop in pairwise(
            [*arrays.find_run_starts(bucket_ids).tolist(), len(batch)]
        ):
            if bucket_ids[start] != bucket:
                bucket = bucket_ids[start]
                rows = []
                fingerprints = None
            rows += batch["marks"][start:stop].drop_null().to_pylist()
            if len(records := batch["records"][start:stop].drop_null()):
                fingerprints = fingerprints or _BucketFingerprints(rows, lengths)
                yield fingerprints, arrays.flatten_strings(records)[0].view(dtype)


def _compare_contexts(
    target_context: np.ndarray, source_context: np.ndarray, sight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the target words an alignment could match and whether it could extend."""
    num_rows, context_size = target_context.shape
    has_match, is_resync_end = np.zeros((2, context_size, num_rows), bool)
    can_extend = np.zeros(num_rows, bool)
    tail_start = max(context_size - sight - RESYNC_WORDS + 1, 0)
    for start in range(0, num_rows, COMPARISON_BATCH_SIZE):
        rows = slice(start, start + COMPARISON_BATCH_SIZE)
        target = target_context[rows].T.copy()
        source = source_context[rows].T.copy()
        equal = target[:, None] == source
        max_lag = RESYNC_WORDS - 1
        equal &= source > 0
        resyncs = equal[max_lag:, max_lag:]
        for lag in range(1, RESYNC_WORDS):
            resyncs = resyncs & equal[max_lag - lag : -lag, max_lag - lag : -lag]
        has_match[:, rows], is_resync_end[max_lag:, rows] = equal.any(
            axis=1
        ), resyncs.any(axis=1)
        can_extend[rows] = (is_resync_end[max_lag:, rows] | resyncs.any(axis=0))[
            tail_start:
        ].any(axis=0)
    # After its last run of matching words, an alignment extends while matches offset mismatches.
    running_score = np.where(has_match, np.int16(1), np.int16(-1))
    for position in range(1, context_size):
        running_score[position] += running_score[position - 1]
    reachable = running_score >= (running_score * is_resync_end).min(axis=0)
    for position in reversed(range(1, context_size)):
        reachable[position - 1] |= reachable[position]
    return (has_match & reachable | can_extend).T, can_extend


def _is_in_dense_region(
    positions: np.ndarray,
    matchable: np.ndarray,
    offsets: np.ndarray,
    min_words: int,
    min_density: float,
) -> np.ndarray:
    """Flag the matchable positions that lie in a dense region of a single document.

    A dense region has at least ``min_words`` words and a matchable fraction of ``min_density`` or more.
    """
    starts, ends = (
        np.flatnonzero(np.diff(matchable, prepend=False, append=False)).reshape(-1, 2).T
    )
    match_cumsum = arrays.lengths_to_offsets(ends - starts)
    # Offset each document's scores far below the previous one's so no region spans two documents.
    baseline = np.searchsorted(offsets, starts, "right") * -len(matchable)
    start_scores = baseline + match_cumsum[:-1] - min_density * starts
    end_scores = baseline + match_cumsum[1:] - min_density * ends
    last_run = (
        len(ends)
        - 1
        - np.searchsorted(np.maximum.accumulate(end_scores[::-1]), start_scores - 1e-3)
    )
    region_ends = np.maximum.accumulate(
        np.where(ends[last_run] - starts >= min_words, ends[last_run], 0)
    )
    return region_ends[np.searchsorted(starts, positions, "right") - 1] > positions
