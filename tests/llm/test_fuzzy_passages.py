import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratehouse.llm import chaining, frames, fuzzy_passages
from ratehouse.llm.chaining import chains
from ratehouse.llm.fuzzy_passages import drop_repeated_passages, build_passage_report
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)
from tests.support import get_physical_plan, session_settings

PASSAGE = generate_text("passage", 120)


def slice_words(text, start, stop):
    return " ".join(text.split()[start:stop])


def embed_passage(passage, seed):
    return f"{generate_text(f'before {seed}', 40)} {passage} {generate_text(f'after {seed}', 40)}"


def make_text_without_passage(seed):
    return f"{generate_text(f'before {seed}', 40)} {generate_text(f'after {seed}', 40)}"


SHADOWED = generate_text("shadowed", 70)
INNER = generate_text("inner", 90)
ROWS = [
    (1, embed_passage(PASSAGE, 1)),
    (2, embed_passage(PASSAGE, 2)),
    (3, embed_passage(apply_random_edits(PASSAGE, 8, 3), 3)),
    (4, embed_passage(slice_words(PASSAGE, 30, 80), 4)),
    (5, embed_passage(slice_words(PASSAGE, 30, 79), 5)),
    (6, embed_passage(PASSAGE.replace("a", "A").replace(" ", "\n "), 6)),
    (7, PASSAGE),
    (8, f"{INNER} {INNER}"),
    (
        9,
        embed_passage(
            f"{slice_words(PASSAGE, 60, 120)} {generate_text(9, 30)} {slice_words(PASSAGE, 0, 60)}",
            9,
        ),
    ),
    # Every seed first occurs in a short quote, before the two documents with the full passage.
    *((20 + i, slice_words(SHADOWED, 10 * i, 10 * i + 40)) for i in range(4)),
    (30, embed_passage(SHADOWED, 30)),
    (31, embed_passage(SHADOWED, 31)),
    *((i, embed_passage(generate_text("common", 55), i)) for i in range(100, 400)),
    (9011, "la " * 500),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def report(spark):
    return build_passage_report(documents(spark, ROWS, clashing=True)).collect()


@pytest.fixture(scope="module")
def by_id(report):
    return {row.doc_id: row for row in report}


@pytest.mark.parametrize(
    ("doc_id", "source"), [(2, 1), (4, 1), (6, 1), (31, 30), (399, 100)]
)
def test_removes_only_the_duplicate_passage_from_later_document(by_id, doc_id, source):
    assert by_id[doc_id].text == make_text_without_passage(doc_id)
    assert {(p.source_id, p.identity) for p in by_id[doc_id].passages} == {
        (source, 1.0)
    }


def test_reports_near_duplicate_as_one_passage(by_id):
    (passage,) = by_id[3].passages
    assert passage.n_words >= 112 and 0.85 < passage.identity < 1
    assert set(make_text_without_passage(3).split()) <= set(by_id[3].text.split())


def test_reports_swapped_halves_as_two_passages(by_id):
    assert [passage.n_words for passage in by_id[9].passages] == [60, 60]
    assert by_id[9].text == embed_passage(generate_text(9, 30), 9)


def test_leaves_other_rows_unchanged(report):
    modified_ids = {2, 3, 4, 6, 7, 9, 31, *range(101, 400), 9011}
    assert {row.doc_id for row in report if row.n_removed} == modified_ids
    unchanged_rows = [(row.doc_id, row.text) for row in report if not row.n_removed]
    assert sort_rows(unchanged_rows) == sort_rows(
        row for row in ROWS if row[0] not in modified_ids
    )


def test_preserves_schema_and_drops_fully_duplicated_documents(spark):
    docs_df = documents(
        spark, [*ROWS[:2], ROWS[6], (10, None), (11, " ")], clashing=True
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(-1).cast("long"))
    result_df = drop_repeated_passages(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert sorted(map(tuple, result_df.collect())) == [
        (*ROWS[0], *CONFLICTING_COLUMNS, -1),
        (
            2,
            make_text_without_passage(2),
            *CONFLICTING_COLUMNS,
            len(make_text_without_passage(2)),
        ),
        (10, None, *CONFLICTING_COLUMNS, -1),
        (11, " ", *CONFLICTING_COLUMNS, -1),
    ]


def modify_words(text, positions):
    # The corrupted words are synthetic test data.
    return " ".join(
        f"{w}x{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def get_deduplicated_texts(spark, rows):
    return {
        row.doc_id: row.text
        for row in build_passage_report(documents(spark, rows)).collect()
    }


def test_removes_short_near_duplicates_with_up_to_20_percent_edits(spark):
    cases = [(50, range(4, 50, 5)[:9]), (50, range(3, 43, 4)), (60, range(45, 55))]
    for length, percent, trial in product((50, 60, 100), (10, 15, 20), range(20)):
        positions = random.Random(trial).sample(
            range(3, length - 3), length * percent // 100
        )
        cases.append((length, positions))
    rows, expected = [], {}
    for source_id, (length, positions) in enumerate(cases):
        passage = generate_text(f"short {source_id}", length)
        duplicate_id = 1000 + source_id
        rows += [
            (source_id, passage),
            (
                duplicate_id,
                embed_passage(modify_words(passage, positions), duplicate_id),
            ),
        ]
        expected |= {
            source_id: passage,
            duplicate_id: make_text_without_passage(duplicate_id),
        }
    assert get_deduplicated_texts(spark, rows) == expected


def test_finds_near_duplicate_despite_many_earlier_partial_matches(spark):
    quotes = [
        slice_words(SHADOWED, 10 * (i % 4), 10 * (i % 4) + 40) for i in range(160)
    ]
    lines = [generate_text(f"line {i}", 15) for i in range(160)]
    # A quote plus a previously seen line meets the minimum passage length, so these are not pruned.
    earlier_rows = list(
        enumerate([*quotes, *lines, *map(" ".join, zip(quotes, lines))])
    )
    rows = [
        *earlier_rows,
        (500, embed_passage(SHADOWED, 500)),
        (501, embed_passage(modify_words(SHADOWED, [35]), 501)),
    ]
    assert get_deduplicated_texts(spark, rows) == dict(rows) | {
        501: make_text_without_passage(501)
    }


def test_extends_alignment_far_beyond_seed_matches(spark):
    # Every seed at either end of the passage first occurs in a quote, and all words are long.
    passage = " ".join(word * 8 for word in generate_text("far", 160).split())
    quotes = [slice_words(passage, 0, 45), slice_words(passage, 115, 160)]
    near_duplicate = modify_words(passage, [10, 30, 130, 150])
    rows = list(
        enumerate(
            [*quotes, embed_passage(passage, 2), embed_passage(near_duplicate, 3)]
        )
    )
    assert get_deduplicated_texts(spark, rows) == dict(rows) | {
        3: make_text_without_passage(3)
    }


def test_removes_entire_passage_with_heavily_edited_ends(spark):
    passage = generate_text("ends", 400)
    near_duplicate = modify_words(passage, [*range(5, 160, 6), *range(240, 396, 6)])
    assert get_deduplicated_texts(
        spark, [(1, passage), (2, embed_passage(near_duplicate, 2))]
    )[2] == make_text_without_passage(2)


def test_multi_pass_result_matches_single_pass(spark, monkeypatch):
    docs_df = documents(spark, ROWS[:9])
    written_columns = []
    write_table = frames.write_table
    single_pass_rows = sorted(build_passage_report(docs_df).collect())

    def write_table_spy(df, path):
        written_columns.append(df.columns[-1])
        return write_table(df, path)

    monkeypatch.setattr(frames, "write_table", write_table_spy)
    monkeypatch.setattr(fuzzy_passages, "WAVE_BYTES", 1)
    assert sorted(build_passage_report(docs_df).collect()) == single_pass_rows
    assert written_columns.count("records") >= 3 and written_columns.count(
        "stretches"
    ) > written_columns.count("more")


def test_short_runs_of_common_word_avoid_quadratic_candidate_pairs(spark, monkeypatch):
    # Synthetic junk: each text is a run of a shared word followed by a run of its own word.
    junk_texts = [f"{'the ' * 30}{f'word{i} ' * 30}" for i in range(60)]
    quotes = [f"word{i} " * 30 for i in range(60)]
    rows = list(enumerate([*quotes, *junk_texts, junk_texts[40]]))
    candidate_pairs = set()
    write_table = frames.write_table

    def write_table_spy(df, path):
        if "more" in (written_df := write_table(df, path)).columns:
            candidate_pairs.update(
                written_df.select("target.doc_id", "key.doc_id").collect()
            )
        return written_df

    monkeypatch.setattr(frames, "write_table", write_table_spy)
    assert get_deduplicated_texts(spark, rows) == dict(rows) | {120: ""}
    assert len(candidate_pairs) < 4 * len(rows)


def test_fetches_each_source_range_at_most_once_per_target(spark, monkeypatch):
    lines = [generate_text(f"line {i}", 12) for i in range(30)]
    rows = [(1, " ".join(lines)), (2, " ".join(reversed(lines)))]
    fetched_bytes = []
    write_table = frames.write_table

    def write_table_spy(df, path):
        if "more" in (written_df := write_table(df, path)).columns:
            fetched_bytes.append(sum(row.hi - row.lo for row in written_df.collect()))
        return written_df

    monkeypatch.setattr(frames, "write_table", write_table_spy)
    assert get_deduplicated_texts(spark, rows) == dict(rows)
    assert (
        0 < max(fetched_bytes) <= len(rows[0][1].encode()) + fuzzy_passages.MARGIN_BYTES
    )


def test_packed_match_row_count_is_independent_of_shuffle_partitions(
    spark, monkeypatch
):
    packed_row_counts = {8: 0, 64: 0}
    write_table = frames.write_table

    def write_table_spy(df, path):
        if "records" in (written_df := write_table(df, path)).columns:
            packed_row_counts[n_partitions] += written_df.count()
        return written_df

    monkeypatch.setattr(frames, "write_table", write_table_spy)
    monkeypatch.setattr(fuzzy_passages, "WAVE_BYTES", 1)
    for n_partitions in packed_row_counts:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            assert get_deduplicated_texts(spark, ROWS[:2])[
                2
            ] == make_text_without_passage(2)
    assert (
        0
        < packed_row_counts[64]
        == packed_row_counts[8]
        <= 3 * spark.sparkContext.defaultParallelism
    )


def test_repetitive_document_is_shuffled_once_with_few_anchors(spark, monkeypatch):
    rows = [(1, f"{INNER} " * 10)]
    anchor_counts = []
    plans = []
    write_table = frames.write_table

    def write_table_spy(df, path):
        plans.append(get_physical_plan(df))
        if "more" in (written_df := write_table(df, path)).columns:
            anchor_counts.extend(
                len(c.positions) for row in written_df.collect() for c in row.chains
            )
        return written_df

    monkeypatch.setattr(frames, "write_table", write_table_spy)
    assert get_deduplicated_texts(spark, rows) == dict(rows)
    assert 0 < max(anchor_counts) < len(rows[0][1].split()) / 4
    assert not any("hashpartitioning(cast(key" in plan for plan in plans)


def test_only_long_alignments_use_scalar_fallback(monkeypatch):
    def make_row(doc_id, shared_text):
        source = embed_passage(shared_text, -doc_id).encode()
        start = len(generate_text(f"before {-doc_id}", 40).encode()) + 1
        chain = {"lo": 0, "hi": len(source), "positions": [40], "starts": [start]}
        excerpt = {
            "lo": 0,
            "source_bytes": len(source),
            "chains": [chain],
            "excerpt": source,
        }
        return {
            "key": {"doc_id": doc_id, "version": 0},
            "text": embed_passage(shared_text, doc_id).encode(),
            "excerpts": [{"key": {"doc_id": -doc_id, "version": 0}, **excerpt}],
        }

    calls, align = [], chaining.align
    monkeypatch.setattr(
        chaining, "align", lambda *args: calls.append(args) or align(*args)
    )
    rows = [
        make_row(1, PASSAGE),
        *(make_row(i, generate_text(f"quote {i}", 20)) for i in range(2, 100)),
    ]
    batches = [pa.RecordBatch.from_pylist(rows)]
    (aligned,) = fuzzy_passages._align_chains(
        fuzzy_passages.PassageMatchConfig(), False, batches
    )
    assert aligned["passages"].flatten().field("n_words").to_pylist() == [120]
    assert len(calls) == 1


def test_handles_empty_input(spark):
    assert build_passage_report(documents(spark, [])).count() == 0


@given(
    st.dictionaries(st.integers(0, 300), st.integers(0, 300), min_size=1, max_size=40)
)
def test_first_chain_has_optimal_score(matches):
    targets, sources = zip(*sorted(matches.items()))

    def gap_penalty(a, b):
        return 0.25 * (targets[b] - targets[a] + sources[b] - sources[a])

    best_scores = []
    for b in range(len(targets)):
        predecessor_scores = [
            best_scores[a] - gap_penalty(a, b)
            for a in range(b)
            if sources[a] < sources[b]
        ]
        best_scores.append(8 + max([0, *predecessor_scores]))
    result = chains(targets, sources, reward=8, gap_cost=0.25)
    assert 8 * len(result[0]) - sum(
        gap_penalty(a, b) for a, b in pairwise(result[0])
    ) == max(best_scores)
    assert sorted(match for chain in result for match in chain) == list(
        range(len(targets))
    )
    assert all(
        a < b and sources[a] < sources[b]
        for chain in result
        for a, b in pairwise(chain)
    )
