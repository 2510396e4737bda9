"""Vectorized alignment of many anchors, with the same result as :func:`chaining.align` for each.

Most alignments end after a few short runs. These are computed here in bulk, with bounded work per
anchor. The rest are reported as unfinished for the caller to align individually: a long alignment
usually covers so many anchors that few of them need to be aligned separately.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratehouse.llm import arrays
from ratehouse.llm.chaining import RESYNC_WORDS

# Words compared in each step of extending a run, and the maximum gaps crossed in each direction.
LOOKS, GAPS = (12, 52), 6
# Maximum number of word pairs compared at once.
MAX_CELLS_PER_BATCH = 1 << 19


class WordRanges(NamedTuple):
    """Word hashes, with the index range that each chain's alignments may use."""

    words: np.ndarray
    first: np.ndarray
    stop: np.ndarray


class Alignments(NamedTuple):
    """The sorted runs of each distinct alignment, concatenated and indexed by ``offsets``."""

    of_anchor: np.ndarray  # alignment index per anchor, or -1 if unfinished
    offsets: np.ndarray
    runs: np.ndarray  # the rows are start, end and shift


def align_from_anchors(
    target: WordRanges, source: WordRanges, anchors: np.ndarray, longest_gap: int
) -> Alignments:
    """Align ``anchors``, whose rows are the chain, target position and source position."""
    texts = _TextPairs(target, source, longest_gap)
    lookahead = longest_gap + RESYNC_WORDS
    runs, is_complete = texts.runs_through(*anchors)
    short_idx = np.flatnonzero(is_complete & (runs[0] < runs[1]))
    chain = anchors[0, short_idx]
    runs = runs[:, short_idx]
    unique_idx, inverse = arrays.numbered(
        arrays.hash_columns(np.uint64([chain, runs[0], runs[2]]))
    )
    chain = chain[unique_idx]
    initial_runs = runs[:, unique_idx]
    alignment_id = np.arange(len(unique_idx))
    unfinished = np.zeros(len(unique_idx), bool)
    all_runs = [np.vstack([alignment_id, initial_runs])]
    gaps = []
    alignment_id = np.tile(alignment_id, 2)
    runs = np.tile(initial_runs, 2)
    direction = np.repeat([-1, 1], len(unique_idx))
    for _ in range(GAPS):
        target_pos = np.where(direction > 0, runs[1], runs[0] - 1)
        edges = np.stack(
            [chain[alignment_id], target_pos, target_pos - runs[2], direction]
        )
        resumes, skips = _find_gap_skips(texts, edges, lookahead)
        has_words = (skips.min(axis=0) > 0) & (skips.max(axis=0) > 1)
        gaps.append(np.vstack([alignment_id, resumes, skips, edges])[:, has_words])
        alignment_id = alignment_id[resumes]
        direction = direction[resumes]
        if not len(alignment_id):
            break
        positions = edges[1:3, resumes] + direction * skips[:, resumes]
        runs, is_complete = texts.runs_through(chain[alignment_id], *positions)
        all_runs.append(np.vstack([alignment_id, runs]))
        unfinished[alignment_id[~is_complete]] = True
        active = ~unfinished[alignment_id]
        alignment_id = alignment_id[active]
        runs = runs[:, active]
        direction = direction[active]
    unfinished[alignment_id] = True
    gaps = np.hstack(gaps)
    all_runs = np.hstack(
        [*all_runs, *_match_words_in_gaps(texts, gaps[:, ~unfinished[gaps[0]]])]
    )
    order = arrays.argsort_columns(
        all_runs[0], *(all_runs[1:] - initial_runs[:, all_runs[0]])
    )
    anchor_to_alignment = np.full(anchors.shape[1], -1)
    anchor_to_alignment[short_idx] = np.where(unfinished[inverse], -1, inverse)
    return Alignments(
        anchor_to_alignment,
        arrays.lengths_to_offsets(np.bincount(all_runs[0])),
        all_runs[1:, order],
    )


class _TextPairs:
    """Vectorized word comparisons between target and source texts.

    An *edge* consists of a chain, the nearest target and source word positions, and a direction.
    """

    def __init__(
        self, target: WordRanges, source: WordRanges, longest_gap: int
    ) -> None:
        padding = np.zeros(max(longest_gap + RESYNC_WORDS, *LOOKS), np.uint64)
        self._sides = target, source
        mirrored = (
            np.hstack([words, words[::-1], padding]) for words, *_ in self._sides
        )
        self._windows = [sliding_window_view(words, len(padding)) for words in mirrored]

    def beyond(self, edges: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """Yield the next ``count`` target words, then source words, with one column per edge.

        Out-of-range positions are padded with a different value on each side so they never match.
        """
        for side, (window_idx, remaining) in enumerate(self._views(edges)):
            words = self._windows[side][window_idx, :count]
            near_end = np.flatnonzero(remaining < count)
            in_bounds = np.arange(count) < remaining[near_end, None]
            words[near_end] = np.where(in_bounds, words[near_end], side)
            yield words.T.copy()

    def runs_through(
        self, chain: np.ndarray, target_pos: np.ndarray, source_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching run through each position, and whether both its ends were reached."""
        behind = self._equal_words((chain, target_pos - 1, source_pos - 1, -1))
        ahead = self._equal_words((chain, target_pos, source_pos, 1))
        runs = np.stack(
            [target_pos - behind, target_pos + ahead, target_pos - source_pos]
        )
        return runs, np.maximum(behind, ahead) < sum(LOOKS)

    def _equal_words(self, edges: tuple) -> np.ndarray:
        (target_idx, remaining), (source_idx, source_remaining) = self._views(edges)
        remaining = np.minimum(remaining, source_remaining)
        lengths = np.zeros(len(target_idx), np.int64)
        for rows in _pieces(len(lengths), arrays.CACHED_VALUES // 4):
            active = np.arange(rows.start, rows.stop)
            offset = 0
            for count in LOOKS:
                target_words = self._windows[0][target_idx[active] + offset, :count]
                differs = (
                    target_words
                    != self._windows[1][source_idx[active] + offset, :count]
                )
                num_equal = differs.argmax(axis=1)
                num_equal[(num_equal == 0) & ~differs[:, 0]] = count
                lengths[active], offset = offset + num_equal, offset + count
                active = active[(num_equal == count) & (remaining[active] > offset)]
        return np.minimum(lengths, remaining)

    def _views(
        self, edges: tuple | np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each side, yield every edge's window index and the word count left in its range."""
        chain, *positions, direction = edges
        for side, position in zip(self._sides, positions):
            behind = position + 1 - side.first.take(chain)
            ahead = side.stop.take(chain) - position
            remaining = np.where(direction > 0, ahead, behind) * (
                (behind > 0) & (ahead > 0)
            )
            yield np.where(
                direction > 0, position, 2 * len(side.words) - 1 - position
            ), remaining


def _pieces(total: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, total)) for start in range(0, total, size))


def _count_from_first_true(flags: np.ndarray) -> np.ndarray:
    """Count the elements from the first true value to the end of axis 0, or 0 if none is true."""
    remaining = np.arange(len(flags), 0, -1).astype(np.min_scalar_type(len(flags)))
    return (flags.view(np.uint8) * remaining.reshape(-1, *[1] * (flags.ndim - 1))).max(
        axis=0
    )


def _find_gap_skips(
    texts: _TextPairs, edges: np.ndarray, lookahead: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether the alignment resumes past each edge, and the words skipped on each side.

    If it does not resume, the skips give the width within which matches could still offset edits.
    """
    resumes = np.zeros(edges.shape[1], bool)
    skips = np.zeros((2, edges.shape[1]), np.int64)
    num_ngrams = lookahead - RESYNC_WORDS + 1
    widths = np.arange(1, lookahead + 1, dtype=np.int32)[:, None]
    for rows in _pieces(len(resumes), MAX_CELLS_PER_BATCH // lookahead**2 + 1):
        target_words, source_words = texts.beyond(edges[:, rows], lookahead)
        equal = target_words[:, None] == source_words
        shared_counts = np.stack(
            [equal.any(axis=1), equal.any(axis=0)], axis=1, dtype=np.int32
        )
        for i in range(1, lookahead):
            shared_counts[i] += shared_counts[i - 1]
        skips[:, rows] = _count_from_first_true(
            (2 * shared_counts.min(axis=1) >= widths)[::-1]
        )
        ngram_equal = equal[:num_ngrams, :num_ngrams]
        for i in range(1, RESYNC_WORDS):
            ngram_equal = ngram_equal & equal[i : i + num_ngrams, i : i + num_ngrams]
        # A repeated n-gram counts only at its first occurrence on each side.
        source_tail = _count_from_first_true(ngram_equal.swapaxes(0, 1))
        target_tail = _count_from_first_true(ngram_equal)
        matched_idx = np.flatnonzero(source_tail.any(axis=0))
        target_skip = widths[:num_ngrams] - 1
        source_skip = num_ngrams - np.int64(source_tail[:, matched_idx])
        is_first = (
            target_tail[np.minimum(source_skip, num_ngrams - 1), matched_idx]
            == num_ngrams - target_skip
        )
        cost = np.maximum(target_skip, source_skip) * lookahead - np.minimum(
            target_skip, source_skip
        )
        best = np.where(is_first, cost, lookahead**2).argmin(axis=0)
        resumes[rows.start + matched_idx] = True
        skips[:, rows.start + matched_idx] = (
            best,
            source_skip[best, np.arange(len(matched_idx))],
        )
    return resumes, skips


def _match_words_in_gaps(texts: _TextPairs, gaps: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the matching words inside gaps, each as an alignment ID and a one-word run."""
    widths = gaps[2:4].max(axis=0)
    order = np.argsort(-widths)
    while len(order):
        width = int(widths[order[0]])
        batch_idx, order = np.split(
            order, [MAX_CELLS_PER_BATCH // (2 * width) ** 2 + 1]
        )
        (alignment_id, resumes), skips, edges = np.split(gaps[:, batch_idx], [2, 4])
        gap_idx, *offsets = _best_alignment_pairs(
            *texts.beyond(edges, width), resumes, skips
        )
        target_pos, source_pos = edges[1:3, gap_idx] + edges[3, gap_idx] * offsets
        yield np.stack(
            [alignment_id[gap_idx], target_pos, target_pos + 1, target_pos - source_pos]
        )


def _best_alignment_pairs(
    target_words: np.ndarray,
    source_words: np.ndarray,
    resumes: np.ndarray,
    skips: np.ndarray,
) -> np.ndarray:
    """Return the gap index and both offsets of every matching pair in each gap's best alignment.

    Each cell of the dynamic programming table holds a score in quarter edits and, in its low bits,
    a backpointer to the last matching pair. Ties therefore resolve to the later pair.
    """
    table_size = len(target_words) + 1
    gap_idx = np.arange(target_words.shape[1])
    score_unit = 1 << (table_size * table_size).bit_length()
    dtype = np.min_scalar_type(-16 * table_size * score_unit)
    edit_cost = 4 * score_unit
    match_reward = np.where(resumes, score_unit, edit_cost).astype(dtype)
    cell_ids = np.arange(table_size * table_size, dtype=dtype).reshape(
        table_size, table_size, 1
    )
    scores = np.empty((table_size, table_size, len(gap_idx)), dtype)
    scores[0], equal = -edit_cost * cell_ids[0], target_words[:, None] == source_words
    for prev_row, row, is_match, cell_id in zip(
        scores, scores[1:], equal, cell_ids[1:, 1:]
    ):
        np.subtract(prev_row, edit_cost, out=row)
        match_score = (prev_row[:-1] & -score_unit) + match_reward + cell_id
        np.maximum(row[1:], np.where(is_match, match_score, row[:-1]), out=row[1:])
        for stride in (1 << power for power in range(len(target_words).bit_length())):
            np.maximum(
                row[stride:], row[:-stride] - stride * edit_cost, out=row[stride:]
            )
    last_cell = np.where(resumes, scores[*skips, gap_idx], scores.max(axis=(0, 1)))
    # As in chaining, a path through a gap with shared words also includes the pair it resumes at.
    in_target_gap, in_source_gap = (
        np.arange(len(target_words))[:, None] < skips[:, None]
    )
    has_resume_pair = (resumes > 0) & (
        (equal & in_source_gap).any(axis=1) & in_target_gap
    ).any(axis=0)
    pairs = [np.vstack([gap_idx, skips])[:, has_resume_pair]]
    while len(gap_idx):
        i, j = np.divmod(last_cell % score_unit, table_size)
        pairs.append(np.stack([gap_idx, i - 1, j - 1])[:, i > 0])
        gap_idx, i, j = pairs[-1]
        last_cell = scores[i, j, gap_idx]
    return np.hstack(pairs)
