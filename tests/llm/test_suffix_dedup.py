import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratehouse.llm.arrays import lengths_to_offsets
from ratehouse.llm.string_sort import multikey_quicksort, build_sort_keys
from ratehouse.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)


def brute_force_suffix_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + min_length] for t in texts for i in range(len(t) - min_length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = True
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        num_spans = sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        )
        expected.append(
            (doc_id, len(text), int(duplicate_mask.sum()), num_spans, kept_bytes)
        )
    return sort_rows(expected)


def run_suffix_dedup(spark, rows, min_length, **sort_options):
    result = remove_duplicate_substrings(
        documents(spark, rows, clashing=True), min_length, **sort_options
    ).collect()
    return sort_rows((*row[:3], len(row.spans), bytes(row.kept)) for row in result)


def test_matches_brute_force_near_min_length_and_on_edge_cases(spark):
    texts = []
    for size in (198, 199, 200, 201, 263, 400):
        passage = generate_text(size, 200).encode("ascii", "ignore").decode()[:size]
        texts += [
            f"1{passage}2",
            f"{generate_text(-size, 90)}3{passage}4{generate_text(size + 0.5, 9)}",
            passage,
        ]
    repeated_text = generate_text("inner", 60)
    split_text = generate_text("parted", 50)
    texts += [
        f"{repeated_text} and {repeated_text}",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    texts += [
        apply_random_edits(generate_text("near", 900), 8, seed) for seed in range(3)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert run_suffix_dedup(spark, rows, 200) == brute_force_suffix_dedup(rows, 200)


def test_deduplicates_common_passage_across_buckets(spark):
    passage = generate_text("passage", 70)
    texts = [
        f"{generate_text(i, 30)} {passage[i % 7 : 150 + i]} {generate_text(-i, 30)}"
        for i in range(1, 300)
    ]
    rows = list(enumerate(texts))
    assert run_suffix_dedup(
        spark, rows, 200, bucket_bytes=40_000
    ) == brute_force_suffix_dedup(rows, 200)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(2, 3_000), (24, 2_000), (61, 2_000)]
)
def test_deduplicates_low_entropy_texts_across_boundaries(spark, length, bucket_bytes):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab\x00é", k=length // 5 + 1)) for _ in range(4)]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(20)))) for i in range(100)
    ]
    assert run_suffix_dedup(
        spark, rows, length, bucket_bytes=bucket_bytes
    ) == brute_force_suffix_dedup(rows, length)


def test_deduplicates_periodic_patterns(spark):
    patterns = [
        generate_text(period, 80)[:period] for period in (1, 2, 7, 63, 64, 65, 130, 250)
    ]
    runs = [
        (pattern * 900)[:size] for pattern in patterns for size in (199, 205, 330, 900)
    ]
    unique_runs = [f"{i}-" * (70 + 3 * i) for i in range(20)]
    rows = [
        (i, generate_text(i, i % 3 * 9) + run + generate_text(-i, i % 2))
        for i, run in enumerate(runs + unique_runs)
    ]
    assert run_suffix_dedup(spark, rows, 200) == brute_force_suffix_dedup(rows, 200)
    assert run_suffix_dedup(spark, [(1, f"<{'=' * 5_000_000}>")], 200) == [
        (1, 5_000_002, 5_000_000, 1, b"<>")
    ]


def test_handles_empty_corpus(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


@given(st.lists(st.text("ab\xff", max_size=30).map(str.encode)))
def test_multikey_quicksort_matches_builtin_sort(strings):
    lengths = np.array([len(string) for string in strings], int)
    data = np.frombuffer(b"".join(strings), np.uint8)
    keys = build_sort_keys(data, lengths_to_offsets(lengths)[:-1], lengths)
    assert [strings[i] for i in multikey_quicksort(keys)] == sorted(strings)
