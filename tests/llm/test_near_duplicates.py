from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratehouse.llm import near_duplicates as module
from ratehouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ratehouse.llm.sketches import (
    SimilarityConfig,
    intersection_sizes,
    pad_sketches,
    count_sketch_mismatches,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    split_words,
)


def brute_force_near_duplicates(rows, n):
    distinct_rows = list(dict.fromkeys(rows))
    shingles = {}
    for row in distinct_rows:
        words = split_words(row[1])
        shingles[row] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }
    groups = {row: [row] for row in distinct_rows}
    for a, b in combinations(distinct_rows, 2):
        overlap = len(shingles[a] & shingles[b])
        is_similar = overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )
        if is_similar and groups[a] is not groups[b]:
            merged = groups[a] + groups[b]
            groups.update(dict.fromkeys(merged, merged))
    min_ids = {
        row: min((member[0] for member in group if member[0] is not None), default=None)
        for row, group in groups.items()
    }
    return sort_rows(
        (row[0], len(shingles[row]), min_ids[row], row[0] == min_ids[row])
        for row in rows
    )


def run_near_duplicate_report(spark, rows, n):
    report_df = find_near_duplicates(
        documents(spark, rows, clashing=True), SimilarityConfig(shingle_words=n)
    )
    return sort_rows(report_df.drop("key").collect())


def test_matches_brute_force_near_threshold_and_on_edge_cases(spark):
    texts = [
        apply_random_edits(
            generate_text(seed, length), num_edits, f"{seed} {num_edits}"
        )
        for seed, length in enumerate([6, 20, 45, 70, 150, 150, 400, 400])
        for num_edits in (0, 0, 1, 2, 3, 4, 6, 9, 12)
    ]
    edit_chain = [generate_text("drift", 200)]
    for step in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    exactly_80_percent = ["a b c d e f g h", "A B  c d\ne f g"]
    rows = [
        *enumerate(texts + edit_chain[::-1] + exactly_80_percent),
        *make_edge_case_rows(),
    ]
    assert run_near_duplicate_report(spark, rows, 4) == brute_force_near_duplicates(
        rows, 4
    )


def test_handles_large_groups_and_common_passage_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_NODES", 40)
    monkeypatch.setattr(module, "LINKS_PER_TASK", 50)
    single_edit = [
        apply_random_edits(generate_text("close", 200), 1, seed) for seed in range(150)
    ]
    multi_edit = [
        apply_random_edits(generate_text("loose", 200), 2 + seed % 3, seed)
        for seed in range(150)
    ]
    with_passage = [
        f"{generate_text('passage', 100)} {generate_text(seed, 5 + seed % 40)}"
        for seed in range(150)
    ]
    rows = list(
        enumerate(
            single_edit + multi_edit + with_passage + [generate_text("copy", 50)] * 200
        )
    )
    assert run_near_duplicate_report(spark, rows, 5) == brute_force_near_duplicates(
        rows, 5
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    rows = [(3, text), (2, apply_random_edits(text, 2, 1)), (None, text)]
    rows += [(4, "x"), (4, "x"), (5, ""), (6, None)]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*rows[i], *CONFLICTING_COLUMNS) for i in (1, 3, 5, 6)
    )


def test_handles_empty_corpus(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_union_sketch_estimates_jaccard_distance():
    values = np.random.default_rng(0).integers(-(2**62), 2**62, 10_000)
    sets = [np.sort(values[:9_000]), np.sort(values[1_000:]), np.sort(values[:3])]
    sketches = pad_sketches(pa.array([hashes[:512] for hashes in sets]), 512)
    mismatches = count_sketch_mismatches(sketches, np.array([0, 2]), np.array([1, 2]))
    assert mismatches / 512 == pytest.approx([0.2, 0], abs=0.05)
    assert intersection_sizes(sets[:2], sets).tolist() == [
        [9_000, 8_000, 3],
        [8_000, 9_000, 0],
    ]
