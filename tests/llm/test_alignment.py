import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratehouse.llm import arrays, chaining, seed_matches
from ratehouse.llm.short_alignments import WordRanges, align_from_anchors

SHORT_TOKEN_LISTS = st.lists(st.integers(1, 2), max_size=12)
TOKEN_RUNS = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 9)), min_size=1, max_size=5
)


@given(SHORT_TOKEN_LISTS, SHORT_TOKEN_LISTS)
def test_resync_minimizes_skipped_words(target, source):
    target, source = [1, *target], [2, *source]
    target_trigrams, source_trigrams = (
        [*zip(side, side[1:], side[2:])] for side in (target, source)
    )
    skips = [
        (target_trigrams.index(gram), source_trigrams.index(gram))
        for gram in target_trigrams
        if gram in source_trigrams
    ]
    expected = min(skips, key=lambda skip: (max(skip), -min(skip), skip), default=None)
    assert chaining._find_resync_offsets(target, source) == expected
    assert chaining._resync_after_single_edit(target, source) == (
        expected if expected and max(expected) == 1 else None
    )


@given(TOKEN_RUNS, TOKEN_RUNS)
def test_vectorized_word_run_alignment_matches_scalar(target_runs, source_runs):
    texts = [
        [word for word, count in runs for _ in range(count)]
        for runs in (target_runs, source_runs)
    ]
    positions = np.indices([len(text) for text in texts]).reshape(2, -1)
    target, source = (
        chaining.WordRuns(
            np.uint64(text), np.array([0, len(text)]), text_positions, longest_gap=2
        )
        for text, text_positions in zip(texts, positions)
    )
    for target_pos, source_pos, n_backward, n_forward in zip(
        *positions, *target.aligned_with(source)
    ):
        if n_forward:
            run = (
                target_pos - n_backward,
                target_pos + n_forward,
                target_pos - source_pos,
            )
            assert chaining.align(*texts, target_pos, source_pos, longest_gap=2) == [
                run
            ]


@pytest.mark.parametrize("longest_gap", [0, 2, 20, 45])
def test_vectorized_short_alignments_match_scalar(longest_gap):
    rng, cases = random.Random(longest_gap), []
    for _ in range(1_500):
        vocab, similarity = range(2, rng.choice([5, 12, 200])), rng.random()
        source = rng.choices(vocab, k=rng.randint(1, 70))
        source = [word for word in source for _ in range(rng.choice([1, 1, 1, 1, 6]))]
        edits = ([word] if rng.random() < similarity**0.3 else None for word in source)
        target = [
            w
            for unchanged in edits
            for w in unchanged or rng.choices(vocab, k=rng.randrange(3))
        ]
        target_pos = rng.randrange(len(target := target or source))
        source_pos = min(
            range(len(source)),
            key=lambda i: (source[i] != target[target_pos], abs(i - target_pos)),
        )
        cases.append((target, source, target_pos, source_pos))
    *texts, target_pos, source_pos = zip(*cases)
    target_ranges, source_ranges = (
        WordRanges(np.uint64(np.concatenate(side)), offsets[:-1], offsets[1:])
        for side in texts
        for offsets in [arrays.lengths_to_offsets([*map(len, side)])]
    )
    anchors = np.stack(
        [
            np.arange(len(cases)),
            target_ranges.first + target_pos,
            source_ranges.first + source_pos,
        ]
    )
    alignments = align_from_anchors(target_ranges, source_ranges, anchors, longest_gap)
    assert 0.5 < (alignments.of_anchor >= 0).mean() < 1
    for case, index, target_base, source_base in zip(
        cases, alignments.of_anchor, target_ranges.first, source_ranges.first
    ):
        if index >= 0:
            runs = alignments.runs[
                :, alignments.offsets[index] : alignments.offsets[index + 1]
            ].T
            runs = runs - [target_base, target_base, target_base - source_base]
            assert [*map(tuple, runs.tolist())] == chaining.align(*case, longest_gap)


def test_first_occurrence_pairing_matches_sort_based_pairing():
    rng = np.random.default_rng(0)
    records = np.zeros(5_000, seed_matches.CORE_DTYPE)
    records["core"], records["sought"] = (
        rng.integers(0, 40, 5_000),
        seed_matches.EVERYWHERE,
    )
    for side in ("before", "after"):
        records[side] = rng.integers(0, 5, 20_000, np.uint8).view("u4")
    doc_indices = np.arange(5_000) // 300
    actual = np.concatenate(
        [*seed_matches._pair_with_first_occurrence(records, 4, doc_indices)]
    )
    expected = np.concatenate(
        [*seed_matches._generate_seed_pairs(records, 4, doc_indices, partners=1)]
    )
    assert len(expected) > 5_000 and actual.tolist() == expected.tolist()
