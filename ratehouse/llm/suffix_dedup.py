"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a text. Each window has a content-defined
anchor (its minimizer), so identical windows have the same anchor offset, ``lead``, and adjacent
windows usually share an anchor. Only suffixes that start at anchors are sorted. Each is shuffled
as a *segment*: the byte range covering all windows that share its anchor.

1. Filter out suffixes with a unique prefix, since they cannot match. In a periodic run, only the
   first suffix is sorted; the rest are already known to be duplicates.
2. Range-partition the remaining suffixes into equal-sized buckets, even if many are identical.
3. Within each bucket, sort the suffixes and their preceding bytes with multikey quicksort. Two
   windows with the same ``lead`` are equal if, in both sort orders, they fall in the same run of
   sufficiently long common prefixes.
4. A window can match one in another bucket only if its bytes from the anchor onward match the
   bucket's first or last suffix. Re-anchor one representative of each such group closer to its
   start and sort again, until entire windows are compared.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm import arrays
from ratehouse.llm.frames import (
    KEY_TYPE,
    Materializer,
    keep,
    select_keyed_texts,
    left_join_sparse,
    apply_bloom_filter,
    workspace,
)
from ratehouse.llm.spans import remove_spans
from ratehouse.llm.string_sort import (
    common_prefix_lengths,
    multikey_quicksort,
    build_sort_keys,
)
from ratehouse.llm.words import minimizers, rolling_hashes
from ratehouse.operators.skew import salted_join

# Grid spacing for re-anchoring unresolved windows after each sort pass. The last pass resolves all.
GRID_SIZES = (16, 1, None)
# ``start`` and ``end`` are byte offsets in the document. A null ``lead`` marks a duplicate span.
SEGMENT_SCHEMA = f"key {KEY_TYPE}, start long, end long, lead long"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, **sort_options: int
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, within and across documents. They may overlap but never span two
    documents. For each row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` and the ``kept`` bytes, which may begin or end mid-character. A duplicate row counts
    as a second occurrence of its text, and texts shorter than ``min_bytes`` are left unchanged.
    ``sort_options`` are passed to :func:`find_duplicate_spans`.
    """
    deduplicated = remove_spans(F.col("text"), F.col("spans"))
    return (
        left_join_sparse(
            select_keyed_texts(docs),
            find_duplicate_spans(docs, min_bytes, **sort_options),
        )
        .select(
            "key.doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            deduplicated.alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.n_removed", "cut.spans", "cut.kept")
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int, *, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``key`` and the possibly overlapping ``spans`` of each document with duplicate windows.

    Each task sorts about ``bucket_bytes`` of suffixes and needs roughly ten times that in memory.
    """
    with workspace(docs.sparkSession) as materialize:
        passes = [
            _find_candidate_segments(select_keyed_texts(docs), min_bytes, materialize)
        ]
        for grid in GRID_SIZES:
            segments = passes[-1].filter("lead IS NOT NULL")
            n_buckets = segments.count() * min_bytes // bucket_bytes + 1
            tie_breaker = (
                [F.xxhash64("key", "start", F.spark_partition_id())] if grid else []
            )
            range_keys = [F.expr("substring(text, int(lead) + 1)"), *tie_breaker]
            compared = segments.repartitionByRange(n_buckets, *range_keys).mapInArrow(
                partial(_find_bucket_duplicates, min_bytes, grid),
                f"{SEGMENT_SCHEMA}, text binary",
            )
            passes.append(materialize(compared))
        duplicates = reduce(DataFrame.union, passes).filter("lead IS NULL")
        spans = F.collect_set(F.struct("start", "end")).alias("spans")
        return keep(duplicates.groupBy("key").agg(spans))


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return segments whose suffixes share a prefix. Only hashes are shuffled to find them."""
    with workspace(texts.sparkSession) as materialize_temp:
        anchors = materialize_temp(
            texts.mapInArrow(
                partial(_anchors, min_bytes), f"{SEGMENT_SCHEMA}, seed long"
            )
        )
        duplicate_seeds = (
            anchors.groupBy("seed").count().filter("count > 1").select("seed")
        )
        candidates = materialize(
            salted_join(anchors.filter("lead IS NOT NULL"), duplicate_seeds, ["seed"])
            .unionByName(anchors.filter("lead IS NULL"))
            .groupBy("key")
            .agg(F.collect_set(F.struct("start", "end", "lead")).alias("wanted"))
        )
    texts = apply_bloom_filter(texts, candidates).join(candidates, "key")
    return materialize(
        texts.mapInArrow(_extract_segments, f"{SEGMENT_SCHEMA}, text binary")
    )


def _anchors(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's offsets, with a hash of its suffix's leading bytes as ``seed``."""
    seed_bytes = 1 << max(min_bytes // 3, 1).bit_length() - 1
    for batch in arrays.split_batches(batches, arrays.SLICE_BYTES // 4):
        data, offsets = arrays.flatten_strings(batch["text"])
        window_anchors = minimizers(
            rolling_hashes(data, seed_bytes), min_bytes - seed_bytes + 1
        )
        bounds = arrays.distinct(
            np.append(arrays.find_run_starts(window_anchors), offsets)
        )
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        start, end = bounds[:-1], np.minimum(
            bounds[1:] - 1 + min_bytes, offsets[text_idx + 1]
        )
        text_idx, start, end = (
            column[end - start >= min_bytes] for column in (text_idx, start, end)
        )
        anchor = window_anchors[start]
        seed_keys = build_sort_keys(
            data, anchor, np.full(len(anchor), seed_bytes)
        ).view(np.uint64)
        seed = arrays.hash_columns(seed_keys.T).view(np.int64)
        period = _find_periods(data, text_idx, seed, anchor, start, end)
        is_span = (period > 0) & (start - period >= offsets[text_idx])
        # Merge each run of periodic segments into one span that starts one period earlier.
        run_starts = np.flatnonzero(
            ~(is_span & np.roll(is_span, 1) & (period == np.roll(period, 1)))
        )
        text_start = offsets[text_idx[run_starts]]
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx[run_starts]),
                "start": (start - period * is_span)[run_starts] - text_start,
                "end": np.maximum.reduceat(end, run_starts) - text_start,
                "lead": pa.array(
                    (anchor - start)[run_starts], mask=is_span[run_starts]
                ),
                "seed": seed[run_starts],
            }
        )


def _find_periods(
    data: np.ndarray,
    text_idx: np.ndarray,
    seed: np.ndarray,
    anchor: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Return each segment's distance to the previous anchor if it also occurs there, else 0."""
    period = np.zeros(len(anchor), np.int64)
    period[1:] = (
        np.diff(anchor) * (seed[1:] == seed[:-1]) * (text_idx[1:] == text_idx[:-1])
    )
    period[period > start] = 0
    for distance in np.unique(period[period > 0]):
        rows = np.flatnonzero(period == distance)
        cum_mismatches = arrays.lengths_to_offsets(data[distance:] != data[:-distance])
        period[rows] *= (
            cum_mismatches[start[rows] - distance]
            == cum_mismatches[end[rows] - distance]
        )
    return period


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, arrays.SLICE_BYTES // 4):
        candidates, offsets = arrays.flatten_lists(batch["wanted"])
        fields = np.stack(
            [
                arrays.offsets_to_row_indices(offsets),
                *(f.fill_null(-1) for f in candidates.flatten()),
            ]
        )
        yield _build_span_batch(batch, *fields[:3, fields[3] < 0])
        row, start, end, lead = fields[:, fields[3] >= 0]
        yield from _build_segment_batches(batch, row, start, start, end - start, lead)


def _build_span_batch(
    batch: pa.RecordBatch, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    null_columns = {
        "lead": pa.nulls(len(row), pa.int64()),
        "text": pa.nulls(len(row), pa.binary()),
    }
    return pa.record_batch(
        {"key": batch["key"].take(row), "start": start, "end": end, **null_columns}
    )


def _build_segment_batches(
    batch: pa.RecordBatch,
    row: np.ndarray,
    text_offset: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
    lead: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield segments of ``size`` bytes starting at ``text_offset`` in the text of each ``row``."""
    data, offsets = arrays.flatten_strings(batch["text"])
    for chunk in arrays.iter_bounded_slices(size, arrays.SLICE_BYTES):
        segment_data = data[
            arrays.concat_ranges(offsets[row[chunk]] + text_offset[chunk], size[chunk])
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row[chunk]),
                "start": start[chunk],
                "end": start[chunk] + size[chunk],
                "lead": lead[chunk],
                "text": arrays.build_binary_array(
                    segment_data, arrays.lengths_to_offsets(size[chunk])
                ),
            }
        )


def _find_bucket_duplicates(
    min_bytes: int, grid: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans and the segments that need a cross-bucket comparison."""
    if not (bucket_batches := list(batches)):
        return
    bucket = pa.concat_batches(bucket_batches)
    start = bucket["start"].to_numpy()
    lead = bucket["lead"].to_numpy()
    anchor = start + lead
    is_duplicate, is_unresolved = _classify_windows(bucket["text"], lead, min_bytes)

    row, min_lead, max_lead = _marked_row_bounds(is_duplicate)
    yield _build_span_batch(
        bucket, row, anchor[row] - max_lead, anchor[row] - min_lead + min_bytes
    )
    for shift in range(0, len(is_unresolved), grid) if grid else ():
        row, min_lead, max_lead = _marked_row_bounds(
            is_unresolved[shift : shift + grid]
        )
        new_start = anchor[row] - shift - max_lead
        size = min_bytes + max_lead - min_lead
        yield from _build_segment_batches(
            bucket, row, new_start - start[row], new_start, size, max_lead
        )


def _classify_windows(
    texts: pa.Array, lead: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (lead, segment) masks of in-bucket duplicates and windows to check in other buckets."""
    data, offsets = arrays.flatten_strings(texts)
    anchor = offsets[:-1] + lead
    suffix_len = np.diff(offsets) - lead
    suffixes = build_sort_keys(data, anchor, suffix_len)
    order = multikey_quicksort(suffixes)
    forward_lcp = common_prefix_lengths(suffixes[order])
    anchor = anchor[order]
    lead = lead[order]
    suffix_len = suffix_len[order]

    reversed_prefixes = build_sort_keys(data[::-1], len(data) - anchor, lead)
    backward_order = multikey_quicksort(reversed_prefixes)
    backward_lcp = common_prefix_lengths(reversed_prefixes[backward_order])
    backward_rank = np.argsort(backward_order)

    lcp_with_first = np.minimum.accumulate(np.append(min_bytes, forward_lcp))
    lcp_with_last = np.minimum.accumulate(np.append(min_bytes, forward_lcp[::-1]))[::-1]
    boundary_lcp = np.maximum(lcp_with_first, lcp_with_last)

    is_duplicate, is_unresolved = np.zeros((2, lead.max() + 1, len(texts)), bool)
    for bytes_before in range(len(is_duplicate)):
        bytes_after = min_bytes - bytes_before
        rows = np.flatnonzero((lead >= bytes_before) & (suffix_len >= bytes_after))
        forward_run = arrays.lengths_to_offsets(forward_lcp < bytes_after)[rows]
        backward_run = arrays.lengths_to_offsets(backward_lcp < bytes_before)[
            backward_rank[rows]
        ]
        groups = np.unique_all(forward_run << 32 | backward_run)
        is_duplicate[bytes_before, order[rows]] = (
            groups.counts[groups.inverse_indices] > 1
        )
        representatives = rows[groups.indices]
        is_unresolved[bytes_before, order[representatives]] = (
            boundary_lcp[representatives] >= bytes_after
        )
    return is_duplicate, is_unresolved


def _marked_row_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the columns with any true value, and the first and last true row of each."""
    columns = np.flatnonzero(mask.any(axis=0))
    mask = mask[:, columns]
    return columns, mask.argmax(axis=0), len(mask) - 1 - mask[::-1].argmax(axis=0)
