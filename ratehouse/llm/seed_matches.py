"""Find seed matches between texts. A seed is a short word sequence with at most one edit.

A seed consists of a *core* of consecutive words plus the *flank* on one side with any one word
deleted. A core starts at every word. Each core is shuffled once, as a packed record with both
flanks, and is expanded into seeds only if it occurs more than once.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratehouse.llm import arrays
from ratehouse.llm.words import split_words

PACKED_SCHEMA = "bucket long, records binary"
# A flank stores one hash byte per word, nearest word in the lowest byte, zero-padded past the text.
FLANK_BYTES = 4
# Cores with identical words and flanks are deduplicated within windows of this many words.
AREA_WORDS = 20
MAX_PAIRS_IN_MEMORY = 1 << 18
KEY_DTYPE = np.dtype([("named", "?"), ("doc_id", "i8"), ("version", "i4")])
LOCATION_DTYPE = np.dtype(
    [("start", "i4"), ("position", "i4"), ("key", KEY_DTYPE)]
)  # byte and word offsets
# Search modes (``sought``) for looking up a core in earlier texts. Any core can be a match source.
NOT_AT_ALL, EVERYWHERE, FIRST_ONLY, UNDER_ANOTHER_KEY = range(4)
CORE_DTYPE = np.dtype(
    [
        ("core", "u4"),
        ("before", "u4"),
        ("after", "u4"),
        ("place", LOCATION_DTYPE),
        ("sought", "u1"),
    ]
)
# ``more`` is set if the seed has other earlier occurrences that it has not been paired with.
MATCH_DTYPE = np.dtype(
    [("position", "i4"), ("key", KEY_DTYPE), ("more", "?"), ("source", LOCATION_DTYPE)]
)
# A match representing part of a run. ``step`` is the word distance to its next anchor, 0 if last.
ANCHOR_DTYPE = np.dtype([*MATCH_DTYPE.descr, ("opens", "?"), ("step", "i4")])


class MatchLengths(NamedTuple):
    """Word counts of a seed, the shortest passage, and the alignment lookahead past an edit."""

    seed: int
    passage: int
    sight: int


def cores(
    lengths: MatchLengths,
    buckets: int,
    waves: int,
    wave: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one wave's packed cores for each ``text``, limited to ``stretches`` if present."""
    core_length = get_core_length(lengths.seed)
    flank_length = _get_flank_length(lengths.seed)
    for batch in arrays.split_batches(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        text_idx = arrays.offsets_to_row_indices(words.offsets)
        core = _hash_cores(hashes, core_length)
        in_bounds = text_idx[: len(core)] == text_idx[core_length - 1 :]
        if "stretches" in batch.schema.names:
            word_idx, search_mode = _find_core_positions_in_spans(
                batch["stretches"], words.offsets, in_bounds
            )
            expanded = _with_run_contexts(
                hashes, text_idx, word_idx, core[word_idx], search_mode, lengths
            )
            word_idx, core, search_mode = (
                column[_hash_partition(expanded[1], waves) == wave]
                for column in expanded
            )
        else:
            word_idx = np.flatnonzero(
                in_bounds & (_hash_partition(core, waves) == wave)
            )
            core = core.take(word_idx)
            search_mode = np.full(len(word_idx), EVERYWHERE, np.uint8)
        if not len(word_idx):
            continue
        core = arrays.splitmix64(core)
        text_idx = text_idx.take(word_idx)
        fingerprints = np.insert(
            fingerprint_words(hashes), words.offsets.repeat(FLANK_BYTES), 0
        )
        flanks = np.ndarray(
            len(fingerprints) - FLANK_BYTES + 1, "<u4", fingerprints, strides=1
        ).copy()
        padded_idx = word_idx + FLANK_BYTES * text_idx
        flank_mask = np.uint32((1 << 8 * flank_length) - 1)
        before = flanks.take(padded_idx).byteswap() & flank_mask
        after = flanks.take(padded_idx + FLANK_BYTES + core_length) & flank_mask
        position = word_idx - words.offsets.take(text_idx)
        window_key = (text_idx << 32 | position // AREA_WORDS << 2 | search_mode).view(
            np.uint64
        )
        unique_idx, _ = arrays.numbered(
            arrays.splitmix64(core + window_key) + (np.uint64(before) << 32 | after)
        )
        bucket = _hash_partition(core.take(unique_idx) << 32, -(-buckets // waves))
        order = np.argsort(bucket, kind="stable")
        unique_idx = unique_idx.take(order)
        records = np.empty(len(unique_idx), CORE_DTYPE)
        text_idx = text_idx.take(unique_idx)
        records["core"], records["sought"] = core.take(
            unique_idx
        ) >> 32, search_mode.take(unique_idx)
        records["before"], records["after"] = before.take(unique_idx), after.take(
            unique_idx
        )
        locations = records["place"]
        locations["position"] = position.take(unique_idx)
        locations["start"] = words.starts.take(
            word_idx.take(unique_idx)
        ) - words.text_starts.take(text_idx)
        for name, column in zip(
            KEY_DTYPE.names, get_key_columns(keys_from_arrow(batch["key"]))
        ):
            locations["key"][name] = column.take(text_idx)
        yield _build_bucket_batch(records, bucket.take(order))


def matches(
    seed_words: int, partners: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each seed occurrence to the first ``partners`` ones, bucketed by the later document."""
    for records in coalesce_records(
        _find_matches_by_bucket(_get_flank_length(seed_words), partners, batches)
    ):
        yield pack_records(records, assign_key_buckets(records["key"], buckets))


def anchors(seed_words: int, found: np.ndarray) -> np.ndarray:
    """Reduce each run of matches at consecutive words to its endpoints and evenly spaced anchors.

    For self-matches, the anchors are close enough that their cores still cover the whole run.
    """
    pair_id = assign_pair_ids(found)
    position = found["position"].astype(np.int64)
    has_more = np.bincount(pair_id[found["more"]], minlength=len(pair_id)) > 0
    shift = position - found["source"]["position"]
    order = arrays.argsort_columns(pair_id, shift, position)
    pair_id = pair_id.take(order)
    shift = shift.take(order)
    position = position.take(order)
    is_run_start = np.zeros(len(order), bool)
    is_run_start[
        arrays.find_run_starts(pair_id, shift, position - np.arange(len(order)))
    ] = True
    is_run_end = np.roll(is_run_start, -1)
    spacing = np.where(
        is_self_match(found).take(order), get_core_length(seed_words), 4 * seed_words
    )
    anchor_idx = np.flatnonzero(is_run_start | is_run_end | (position % spacing == 0))
    records = np.empty(len(anchor_idx), ANCHOR_DTYPE)
    records[list(MATCH_DTYPE.names)] = found.take(order.take(anchor_idx))
    records["more"], records["opens"] = (
        has_more[pair_id[anchor_idx]],
        is_run_start[anchor_idx],
    )
    records["step"] = np.where(is_run_end[anchor_idx], 0, np.diff(anchor_idx, append=0))
    return records


def coalesce_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge small chunks so that not every bucket sends a row to every next-shuffle bucket."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        if (
            buffer
            and buffered_bytes + chunk.nbytes
            > MAX_PAIRS_IN_MEMORY * MATCH_DTYPE.itemsize
        ):
            yield concat_records(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        yield concat_records(buffer)


def concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays of one dtype, copying raw bytes rather than individual fields."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def pack_records(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket."""
    order = np.argsort(bucket, kind="stable")
    return _build_bucket_batch(records.take(order), bucket.take(order))


def unpack_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the records of each bucket. Input rows must be sorted by bucket."""
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        data, offsets = arrays.flatten_strings(batch["records"])
        for bucket_bytes in np.split(
            data, offsets[arrays.find_run_starts(batch["bucket"].to_numpy())[1:]]
        ):
            yield bucket_bytes.view(dtype)


def get_core_length(seed_words: int) -> int:
    """Return how many of a seed's words are guaranteed to lie on one side of an edit."""
    return (seed_words + 1) // 2


def get_key_columns(keys: np.ndarray) -> list[np.ndarray]:
    """Return the columns of the document keys in comparison order."""
    return [keys[name] for name in KEY_DTYPE.names]


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each document key."""
    has_id, doc_id, version = (
        column.astype(np.uint64) for column in get_key_columns(keys)
    )
    return arrays.hash_columns([doc_id, version << 1 | has_id])


def assign_key_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Return the hash bucket of each document key."""
    return _hash_partition(hash_keys(keys), buckets)


def keys_from_arrow(keys: pa.Array) -> np.ndarray:
    """Convert Spark's Arrow document keys to NumPy records."""
    doc_id, version = keys.flatten()
    records = np.empty(len(keys), KEY_DTYPE)
    for name, column in zip(
        KEY_DTYPE.names, (doc_id.is_valid(), doc_id.fill_null(0), version)
    ):
        records[name] = np.asarray(column)
    return records


def keys_to_arrow(keys: np.ndarray) -> pa.Array:
    """Convert NumPy document keys to the Arrow struct array that Spark uses."""
    has_id, doc_id, version = map(np.ascontiguousarray, get_key_columns(keys))
    return arrays.build_struct_array(
        doc_id=pa.array(doc_id, mask=~has_id), version=version
    )


def assign_pair_ids(found: np.ndarray) -> np.ndarray:
    """Assign each match an ID shared by all matches between the same two documents."""
    target_hash = hash_keys(found["key"])
    source_hash = hash_keys(found["source"]["key"])
    return arrays.numbered(arrays.splitmix64(target_hash) + source_hash)[1]


def is_self_match(found: np.ndarray) -> np.ndarray:
    """Return a mask of the matches whose source and target are the same document."""
    return found["key"] == found["source"]["key"]


def fingerprint_words(hashes: np.ndarray) -> np.ndarray:
    """Reduce each word hash to a nonzero one-byte fingerprint."""
    return (hashes % 255).astype(np.uint8) + 1


def _get_flank_length(seed_words: int) -> int:
    return min(seed_words // 2 + 1, FLANK_BYTES)


def _hash_cores(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``length`` consecutive words."""
    core = hashes[: max(len(hashes) - length + 1, 0)].copy()
    for shift in range(1, length):
        core *= np.uint64(0x9E3779B97F4A7C15)
        core += hashes[shift : shift + len(core)]
    return core


def _hash_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each hash to a partition using its upper 32 bits."""
    return ((hashes >> 32) * num_partitions >> 32).astype(
        np.min_scalar_type(num_partitions)
    )


def _find_core_positions_in_spans(
    span_lists: pa.Array, text_offsets: np.ndarray, in_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid core start positions within the spans, and whether to search for each."""
    spans, offsets = arrays.flatten_lists(span_lists)
    start, stop, is_query = map(
        np.asarray, map(spans.field, ("first", "stop", "sought"))
    )
    span_word_idx = arrays.concat_ranges(
        text_offsets[arrays.offsets_to_row_indices(offsets)] + start, stop - start
    )
    word_idx = arrays.distinct(span_word_idx[span_word_idx < len(in_bounds)])
    word_idx = word_idx[in_bounds[word_idx]]
    return word_idx, np.isin(word_idx, span_word_idx[np.repeat(is_query, stop - start)])


def _with_run_contexts(
    hashes: np.ndarray,
    text_idx: np.ndarray,
    word_idx: np.ndarray,
    core: np.ndarray,
    is_query: np.ndarray,
    lengths: MatchLengths,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Append copies of the cores in a run of one repeated word, keyed by each nearby context word.

    A run too short to be a passage can only be part of one if the source shares a nearby word on
    the same side. It is therefore looked up by context word, not against all runs of that word.
    """
    bounds = np.append(arrays.find_run_starts(hashes, text_idx), len(hashes))
    run_idx = arrays.offsets_to_row_indices(bounds)[word_idx]
    in_run_idx = np.flatnonzero(
        word_idx + get_core_length(lengths.seed) <= bounds[run_idx + 1]
    )
    runs, run_idx = np.unique(run_idx[in_run_idx], return_inverse=True)
    start = bounds[runs, None]
    stop = bounds[runs + 1, None]
    steps = np.arange(2 * lengths.passage + lengths.sight)
    neighbor_idx = np.hstack([start - 1 - steps, stop + steps])
    in_lookahead = np.tile(steps < lengths.sight, 2)
    valid = (
        (neighbor_idx >= 0)
        & (neighbor_idx < len(text_idx))
        & (text_idx.take(neighbor_idx, mode="clip") == text_idx[start])
    )
    neighbor_hash = hashes.take(neighbor_idx, mode="clip")
    # If the run's word recurs within the lookahead, an alignment can resume there and look further.
    resumes = (valid & in_lookahead & (neighbor_hash == hashes[start])).any(
        axis=1, keepdims=True
    )
    is_short = (~resumes & (stop - start < lengths.passage))[run_idx, 0]
    contexts = np.sort(
        np.where(
            valid & (in_lookahead | resumes), neighbor_hash + (neighbor_idx >= stop), 0
        ),
        axis=1,
    )
    is_distinct = np.diff(contexts, axis=1, prepend=np.uint64(0)) > 0
    offsets = arrays.lengths_to_offsets(is_distinct.sum(axis=1))
    counts = np.diff(offsets)[run_idx]
    copy_idx = in_run_idx.repeat(counts)
    context = contexts[is_distinct][arrays.concat_ranges(offsets[run_idx], counts)]
    by_context = is_query[in_run_idx] & is_short
    base_mode = is_query.astype(np.uint8)
    base_mode[in_run_idx[by_context]] = FIRST_ONLY
    return (
        np.append(word_idx, word_idx[copy_idx]),
        np.append(core, arrays.hash_columns([core[copy_idx], context])),
        np.append(
            base_mode,
            np.where(by_context, EVERYWHERE, UNDER_ANOTHER_KEY).repeat(counts),
        ),
    )


def _find_matches_by_bucket(
    flank_length: int, partners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for records in unpack_records(batches, CORE_DTYPE):
        records = records.take(_repeated(records["core"]))
        records = records.take(_argsort_by_location(records["place"]))
        locations = np.ascontiguousarray(records["place"])
        doc_starts = arrays.find_run_starts(*get_key_columns(locations["key"]))
        doc_idx = arrays.offsets_to_row_indices(np.append(doc_starts, len(locations)))
        if partners == 1 and (records["sought"] == EVERYWHERE).all():
            pair_chunks = _pair_with_first_occurrence(records, flank_length, doc_idx)
        else:
            pair_chunks = _generate_seed_pairs(records, flank_length, doc_idx, partners)
        for pairs in pair_chunks:
            match_records = np.empty(len(pairs), MATCH_DTYPE)
            targets = locations.take(pairs >> 32)
            match_records["key"], match_records["position"] = (
                targets["key"],
                targets["position"],
            )
            match_records["source"], match_records["more"] = (
                locations.take((pairs & 0xFFFFFFFF) >> 1),
                pairs & 1,
            )
            yield match_records


def _repeated(core: np.ndarray) -> np.ndarray:
    """Return the indices of the cores that occur more than once."""
    first_idx = arrays.find_first_occurrences(core.astype(np.uint64))
    is_repeated = first_idx != np.arange(len(first_idx))
    is_repeated[first_idx[is_repeated]] = True
    return np.flatnonzero(is_repeated)


def _argsort_by_location(locations: np.ndarray) -> np.ndarray:
    """Argsort by document and position, comparing versions only if an ID has more than one."""
    has_id, doc_id, version = map(
        np.ascontiguousarray, get_key_columns(locations["key"])
    )
    order = arrays.argsort_columns(
        has_id, doc_id, position := locations["position"].copy()
    )
    ids = has_id.take(order), doc_id.take(order)
    if len(arrays.find_run_starts(*ids)) == len(
        arrays.find_run_starts(*ids, version.take(order))
    ):
        return order
    return arrays.argsort_columns(has_id, doc_id, version, position)


def _build_bucket_batch(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    starts = arrays.find_run_starts(bucket)
    byte_offsets = np.append(starts, len(bucket)) * records.itemsize
    payloads = arrays.build_binary_array(records.view(np.uint8), byte_offsets)
    return pa.record_batch(
        {"bucket": bucket[starts].astype(np.int64), "records": payloads}
    )


def _pair_with_first_occurrence(
    records: np.ndarray, flank_length: int, doc_idx: np.ndarray
) -> Iterator[np.ndarray]:
    """Pair each seed with its first occurrence, without sorting the seeds.

    Fast path of :func:`_generate_seed_pairs` for one partner with all cores in ``EVERYWHERE`` mode.
    """
    pairs_by_side = []
    for side in ("before", "after"):
        core_idx, seeds = _expand_cores_to_seeds(
            records["core"], records[side], flank_length
        )
        first_idx = arrays.find_first_occurrences(seeds)
        duplicate_idx = np.flatnonzero(first_idx != np.arange(len(first_idx)))
        first_idx = first_idx.take(duplicate_idx)
        later = core_idx.take(duplicate_idx)
        second_doc = np.full(len(seeds), len(doc_idx))
        target_doc = doc_idx.take(later)
        np.minimum.at(second_doc, first_idx, target_doc)
        pairs = (
            later << 32
            | core_idx.take(first_idx) << 1
            | (second_doc.take(first_idx) != target_doc)
        )
        pairs_by_side.append(pairs.take(arrays.find_run_starts(pairs)))
    pairs = np.sort(np.concatenate(pairs_by_side), kind="stable")
    pairs = pairs.take(arrays.find_run_starts(pairs))
    for start in range(0, len(pairs), MAX_PAIRS_IN_MEMORY):
        yield pairs[start : start + MAX_PAIRS_IN_MEMORY]


def _generate_seed_pairs(
    records: np.ndarray, flank_length: int, doc_idx: np.ndarray, partners: int
) -> Iterator[np.ndarray]:
    """Yield pairs of cores that share a seed, encoded as ``later << 32 | earlier << 1 | more``.

    The records must be in corpus order.
    """
    sides = [
        _rank_seed_occurrences(records["core"], records[side], flank_length)
        for side in ("before", "after")
    ]
    core_idx, rank = map(np.concatenate, zip(*sides))
    search_mode = records["sought"][core_idx]
    is_query = search_mode == EVERYWHERE
    # A source that later texts have not been paired with yet needs one match to stay in the search.
    needs_one_match = np.where(
        search_mode == FIRST_ONLY,
        rank > 0,
        (search_mode == NOT_AT_ALL) & (rank >= partners),
    )
    match_counts = np.where(is_query, np.minimum(rank, partners), needs_one_match)
    later = np.flatnonzero(match_counts)
    later = later[arrays.argsort_columns(core_idx[later])]
    for chunk in arrays.iter_bounded_slices(match_counts[later], MAX_PAIRS_IN_MEMORY):
        target_idx = later[chunk]
        first_idx = target_idx - rank[target_idx]
        count = match_counts[target_idx]
        has_more = is_query[target_idx] & (
            doc_idx[core_idx[first_idx + count]] != doc_idx[core_idx[target_idx]]
        )
        earlier = core_idx[arrays.concat_ranges(first_idx, count)]
        yield arrays.distinct(
            np.repeat(core_idx[target_idx] << 32 | has_more, count) | earlier << 1
        )


def _rank_seed_occurrences(
    core: np.ndarray, flank: np.ndarray, flank_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core index and zero-based rank of each seed occurrence, grouped by seed."""
    core_idx, seeds = _expand_cores_to_seeds(core, flank, flank_length)
    order = np.argsort(seeds, kind="stable")
    counts = np.diff(arrays.find_run_starts(seeds[order]), append=len(order))
    return core_idx[order], arrays.concat_ranges(np.zeros_like(counts), counts)


def _expand_cores_to_seeds(
    core: np.ndarray, flank: np.ndarray, flank_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each core into its distinct seeds, returning the core index and value of each seed."""
    flank = flank.copy()
    variants = [
        flank >> 8 * (n + 1) << 8 * n | flank & (1 << 8 * n) - 1
        for n in range(flank_length)
    ]
    valid = [variant >> 8 * (flank_length - 2) & 0xFF > 0 for variant in variants]
    for n in range(1, flank_length):
        valid[n] &= variants[n] != variants[n - 1]
    valid_idx = np.flatnonzero(np.column_stack(valid))
    core_idx = valid_idx // flank_length
    return core_idx, (core.astype(np.uint64) << 32).take(core_idx) | np.column_stack(
        variants
    ).take(valid_idx)
