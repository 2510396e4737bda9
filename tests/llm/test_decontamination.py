import random
import re
from itertools import combinations

import pytest

from ratehouse.llm import positional_index
from ratehouse.llm.decontamination import measure_contamination, drop_contaminated
from ratehouse.llm.positional_index import build_index, find_phrases
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

LONG = generate_text("long item", 30)
SHORT = "Short, item!"
BENCHMARK_ITEMS = [(2, LONG), (10, LONG), (10, LONG), (3, SHORT), (6, "la la")]
BENCHMARK_ITEMS += [(4, None), (5, "?!"), (None, "one")]


def split_alphanumeric_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_alphanumeric_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_item_ids)
        ), contaminated


def test_contamination_report_matches_brute_force(spark):
    words = LONG.split()
    texts = [
        LONG,
        " ".join(words[:12]),
        " ".join(words[12:20]),
        f"{generate_text(1, 247)} {'_'.join(words[5:18])}",
        f"{generate_text(1, 248)} {'; '.join(words[5:18])}",
        f"{' '.join(words[:15])} break {' '.join(words[10:])} SHORT item short",
        "item short",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    report_df = measure_contamination(
        documents(spark, rows, clashing=True),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert sort_rows(report_df.drop("key", "spans").collect()) == sort_rows(
        brute_force_contamination(rows, BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_proximity_search_across_multiple_segments_and_blocks(
    spark, tmp_path, monkeypatch, slop
):
    monkeypatch.setattr(positional_index, "SEGMENT_BYTES", 300)
    monkeypatch.setattr(positional_index, "CANDIDATES_AT_ONCE", 20)
    rng = random.Random(slop)
    rows = [(i, " ".join(rng.choices("abcde", k=rng.randrange(25)))) for i in range(60)]
    items = [(i, " ".join(rng.choices("abcdef", k=2 + i))) for i in range(6)]

    expected = set()
    for doc_id, text in rows:
        words = text.split()
        for item_id, item in items:
            for start in range(max(len(item.split()) - 3, 1)):
                phrase = item.split()[start : start + 4]
                max_distance = len(phrase) - 1 + slop
                spans = {
                    (first, rest[-1])
                    for first in range(len(words))
                    for rest in combinations(
                        range(first + 1, len(words))[:max_distance], len(phrase) - 1
                    )
                    if [words[pos] for pos in (first, *rest)] == phrase
                }
                for a, b in spans:
                    if not any(a <= c and d <= b for c, d in spans - {(a, b)}):
                        expected |= {
                            (doc_id, str(item_id), pos) for pos in range(a, b + 1)
                        }

    index = build_index(documents(spark, rows), str(tmp_path / "index"))
    matches_df = find_phrases(
        index, create_benchmark_df(spark, items), window=4, slop=slop, block_bytes=30
    )
    positions_df = matches_df.selectExpr(
        "key.doc_id", "item_id", "explode(sequence(start, end - 1))"
    )
    assert sort_rows(positions_df.collect()) == sort_rows(expected)


def test_drops_only_contaminated_rows(spark):
    rows = [(1, LONG), (1, "same id, other text"), (None, LONG), (2, None), (2, None)]
    clean_df = drop_contaminated(
        documents(spark, rows, clashing=True),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        (*rows[i], *CONFLICTING_COLUMNS) for i in (1, 3, 4)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        measure_contamination(
            documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    (row,) = measure_contamination(
        documents(spark, [(1, LONG)]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (30, 0, False)
