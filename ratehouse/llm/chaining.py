"""Collinear chaining of the seed matches between two word sequences, and alignment of a chain."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from operator import add, sub
from typing import NamedTuple

import numpy as np

from ratehouse.llm import arrays

# Number of consecutive matching words needed to resynchronize an alignment after an edit.
RESYNC_WORDS = 3
# Number of words compared per step when extending a long match.
STRIDE = 12


class MatchRun(NamedTuple):
    """An exact match: ``target[start:end]`` equals ``source[start - shift : end - shift]``."""

    start: int
    end: int
    shift: int


class WordRuns:
    """The runs of a single repeated word that contain the given positions in concatenated texts."""

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        longest_gap: int,
    ) -> None:
        run_bounds = np.append(
            arrays.find_run_starts(hashes, arrays.offsets_to_row_indices(offsets)),
            len(hashes),
        )
        run_indices = arrays.offsets_to_row_indices(run_bounds).take(positions)
        self.places = positions
        self.words = hashes.take(positions)
        self.starts = run_bounds.take(run_indices)
        self.ends = run_bounds.take(run_indices + 1)
        self._sight = longest_gap + RESYNC_WORDS
        # For each word boundary, build a bitmask of the word hashes in the preceding window.
        self._seen = np.pad(np.uint64(1) << (hashes & 63), self._sight)
        width = 1
        while width < self._sight:
            step = min(width, self._sight - width)
            self._seen = self._seen[:-step] | self._seen[step:]
            width = width + step

    def aligned_with(self, other: "WordRuns") -> tuple[np.ndarray, np.ndarray]:
        """Return how far :func:`align` extends backward and forward from each position.

        Both lengths are 0 if the words differ or the alignment might continue beyond the run.
        """
        backward_lengths = np.minimum(
            self.places - self.starts, other.places - other.starts
        )
        forward_lengths = np.minimum(self.ends - self.places, other.ends - other.places)
        stays_in_run = self.words == other.words
        for offset in (-backward_lengths, forward_lengths + self._sight):
            self_mask, other_mask = (
                runs._seen.take(runs.places + offset) for runs in (self, other)
            )
            stays_in_run &= self_mask & other_mask == 0
        return backward_lengths * stays_in_run, forward_lengths * stays_in_run


def chains(
    target_positions: Sequence[int],
    source_positions: Sequence[int],
    reward: float,
    gap_cost: float,
) -> list[list[int]]:
    """Group matches, sorted by target position, into chains that are collinear in both texts.

    A chain scores ``reward`` per match, minus ``gap_cost`` for each word between matches in either
    text. The gap penalty separates into one term for each of the two matches, so the best
    predecessor is a prefix maximum over source positions. Only the breakpoints where that maximum
    increases are stored, and they are looked up by binary search. Returns the match indices of
    each chain, best chain first.
    """
    breakpoints = [-math.inf]
    prefix_maxima = [-math.inf]
    best_matches = [-1]
    scores, predecessors = [], []
    for match, (target, source) in enumerate(zip(target_positions, source_positions)):
        index = bisect_left(breakpoints, source)
        position_cost = gap_cost * (target + source)
        prefix_score = prefix_maxima[index - 1] - position_cost
        scores.append(score := reward + prefix_score if prefix_score > 0 else reward)
        predecessors.append(best_matches[index - 1] if prefix_score > 0 else -1)
        stop = bisect_right(prefix_maxima, new_max := score + position_cost, index)
        if stop == index + 1:
            breakpoints[index], prefix_maxima[index], best_matches[index] = (
                source,
                new_max,
                match,
            )
        else:
            (
                breakpoints[index:stop],
                prefix_maxima[index:stop],
                best_matches[index:stop],
            ) = ([source], [new_max], [match])

    all_chains, visited = [], {-1}
    for match in sorted(range(len(scores)), key=scores.__getitem__, reverse=True):
        chain = []
        while match not in visited:
            visited.add(match)
            chain.append(match)
            match = predecessors[match]
        if chain:
            all_chains.append(chain[::-1])
    return all_chains


def align(
    target: list, source: list, position: int, source_position: int, longest_gap: int
) -> list[MatchRun]:
    """Extend an anchor in both directions across edits and return the runs of matching words."""
    anchor = _extend_exact_match(target, source, position, source_position)
    if anchor.start == anchor.end:
        return []
    runs = [anchor]
    for direction in (-1, 1):
        run, resync = anchor, True
        while resync:
            boundary = run.end if direction > 0 else run.start
            target_words = _get_adjacent_words(
                target, boundary, direction, longest_gap + RESYNC_WORDS
            )
            source_words = _get_adjacent_words(
                source, boundary - run.shift, direction, longest_gap + RESYNC_WORDS
            )
            if resync := _resync_after_single_edit(target_words, source_words):
                pairs = [resync]
            elif set(target_words).isdisjoint(source_words):
                break
            elif resync := _find_resync_offsets(target_words, source_words):
                pairs = [
                    *_equal_words(
                        target_words[: resync[0]], source_words[: resync[1]], True
                    ),
                    resync,
                ]
            else:
                pairs = _equal_words(target_words, source_words, False)
            for target_skip, source_skip in pairs:
                start = (
                    boundary + target_skip
                    if direction > 0
                    else boundary - target_skip - 1
                )
                runs.append(
                    MatchRun(
                        start,
                        start + 1,
                        run.shift + direction * (target_skip - source_skip),
                    )
                )
            if resync:
                run = runs[-1] = _extend_exact_match(
                    target, source, start, start - runs[-1].shift
                )
    return sorted(runs)


def passages(
    runs: list[tuple[int, int, int]], identity: float, min_words: int
) -> Iterator[tuple[int, int, float]]:
    """Yield the start, end and match ratio of each maximal segment that meets ``identity``."""
    if not runs or runs[-1][1] - runs[0][0] < min_words:
        return
    starts, ends, shifts = zip(*runs)
    cum_matches = [0, *accumulate(map(sub, ends, starts))]
    deletions = [a - b if a > b else 0 for a, b in pairwise(shifts)]
    cum_edits = [0, *accumulate(map(add, map(sub, starts[1:], ends), deletions))]
    # A range of runs meets the threshold if the score after the last is at least that before the first.
    scores = [
        (1 - identity) * matches - identity * edits
        for matches, edits in zip(cum_matches[1:], cum_edits)
    ]
    suffix_maxima = [*accumulate(reversed(scores), max)][::-1]
    stop = 0
    for first, start in enumerate(starts):
        min_score = (
            (1 - identity) * cum_matches[first] - identity * cum_edits[first] - 1e-9
        )
        prev_stop = stop
        while stop < len(runs) and suffix_maxima[stop] >= min_score:
            stop += 1
        if stop > prev_stop and ends[stop - 1] - start >= min_words:
            matches = cum_matches[stop] - cum_matches[first]
            yield start, ends[stop - 1], matches / (
                matches + cum_edits[stop - 1] - cum_edits[first]
            )
        if stop == len(runs):
            return


def _extend_exact_match(
    target: list, source: list, position: int, source_position: int
) -> MatchRun:
    shift = position - source_position
    start = end = position
    min_start = max(0, shift)
    max_end = min(len(target), len(source) + shift)
    while start > min_start and target[start - 1] == source[start - 1 - shift]:
        start -= 1
    while (stop := end + STRIDE) <= max_end:
        if target[end:stop] != source[end - shift : stop - shift]:
            break
        end = stop
    while end < max_end and target[end] == source[end - shift]:
        end += 1
    return MatchRun(start, end, shift)


def _get_adjacent_words(words: list, boundary: int, direction: int, count: int) -> list:
    return (
        words[boundary : boundary + count]
        if direction > 0
        else words[max(boundary - count, 0) : boundary][::-1]
    )


def _resync_after_single_edit(
    target_words: list, source_words: list
) -> tuple[int, int] | None:
    """Fast path of :func:`_find_resync_offsets` for one substitution, deletion or insertion."""
    for target_skip, source_skip in ((0, 1), (1, 0), (1, 1)):
        ngram = target_words[target_skip : target_skip + RESYNC_WORDS]
        if (
            ngram == source_words[source_skip : source_skip + RESYNC_WORDS]
            and len(ngram) == RESYNC_WORDS
        ):
            return target_skip, source_skip
    return None


def _find_resync_offsets(
    target_words: list, source_words: list
) -> tuple[int, int] | None:
    """Return the fewest words to skip on each side to reach ``RESYNC_WORDS`` matching words."""
    target_ngrams, source_ngrams = (
        zip(*[words[n:] for n in range(RESYNC_WORDS)])
        for words in (target_words, source_words)
    )
    source_offsets = dict(
        zip([*source_ngrams][::-1], range(len(source_words) - RESYNC_WORDS, -1, -1))
    )
    best = (len(target_words) + len(source_words), 0, None)
    for target_skip, ngram in enumerate(target_ngrams):
        if target_skip > best[0]:
            break
        if ngram in source_offsets:
            skips = target_skip, source_offsets.pop(ngram)
            best = min(best, (max(skips), -min(skips), skips))
    return best[2]


def _trim_to_alignable_prefixes(
    target_words: list, source_words: list
) -> tuple[list, list]:
    """Trim both lists to the prefixes in which shared words could still offset the edit cost."""
    while shared := set(target_words).intersection(source_words):
        target_indices = [i for i, word in enumerate(target_words) if word in shared]
        source_indices = [j for j, word in enumerate(source_words) if word in shared]
        prefix_length = 0
        for n_matches, (i, j) in enumerate(zip(target_indices, source_indices), 1):
            if i < 2 * n_matches > j:
                prefix_length = 2 * n_matches
        if prefix_length >= max(len(target_words), len(source_words)):
            break
        target_words, source_words = (
            target_words[:prefix_length],
            source_words[:prefix_length],
        )
    return target_words, source_words


def _equal_words(
    target_words: list, source_words: list, is_global: bool
) -> list[tuple[int, int]]:
    """Return the index pairs of matching words in the best start-anchored alignment of short lists.

    If ``is_global``, the alignment spans both lists. Otherwise it stops where matches no longer
    offset the edit cost.
    """
    if not is_global:
        target_words, source_words = _trim_to_alignable_prefixes(
            target_words, source_words
        )
    shared = set(target_words).intersection(source_words)
    if not shared:
        return []
    source_candidates = [
        (j, word) for j, word in enumerate(source_words) if word in shared
    ]
    pairs = [
        (i, j)
        for i, w in enumerate(target_words)
        if w in shared
        for j, word in source_candidates
        if word == w
    ]
    # Inside an alignment, an edit lowers the identity far more than a match raises it.
    reward, end_pairs = (
        (0.25, [(len(target_words), len(source_words))]) if is_global else (1, [])
    )
    # Upper bound on the score still attainable after each target word, used to prune paths.
    score_deltas = [1 if word in shared else -1 for word in target_words[:0:-1]]
    max_gain = [
        *accumulate(score_deltas, lambda acc, delta: max(acc + delta, 0), initial=0)
    ][::-1]
    paths = [(0, -1, -1, None)]
    for i, j in pairs + end_pairs:
        score = predecessor = None
        for path_index, (prev_score, prev_i, prev_j, _) in enumerate(paths):
            if prev_i < i and prev_j < j:
                candidate_score = (
                    prev_score
                    - (i - prev_i if i - prev_i > j - prev_j else j - prev_j)
                    + 1
                )
                if predecessor is None or candidate_score >= score:
                    score, predecessor = candidate_score, path_index
        if is_global or score + reward + max_gain[i] >= 0:
            paths.append((score + reward, i, j, predecessor))
    aligned_pairs, (_, i, j, predecessor) = [], paths[-1] if is_global else max(paths)
    while predecessor is not None:
        aligned_pairs.append((i, j))
        _, i, j, predecessor = paths[predecessor]
    return aligned_pairs[::-1]
