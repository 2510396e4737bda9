import random

import numpy as np

from ratehouse.llm import chaining, frames, screening
from ratehouse.llm.fuzzy_passages import build_passage_report
from tests.llm.corpus import documents, generate_text


def test_skips_text_fetch_for_short_shared_phrase(spark, monkeypatch):
    phrase = generate_text("phrase", 8)
    passage = generate_text("passage", 60)
    rows = [
        (i, f"{generate_text(f'before {i}', 40)} {phrase} {generate_text(i, 40)}")
        for i in range(50)
    ]
    rows += [(50, passage), (51, f"{rows[0][1][:20]} {passage}")]
    fetched_pairs = set()
    original_write_table = frames.write_table

    def write_table_spy(df, path):
        if "more" in (stored_df := original_write_table(df, path)).columns:
            fetched_pairs.update(
                map(tuple, stored_df.select("target.doc_id", "key.doc_id").collect())
            )
        return stored_df

    monkeypatch.setattr(frames, "write_table", write_table_spy)
    modified_df = build_passage_report(documents(spark, rows)).filter("n_removed > 0")
    assert [row.doc_id for row in modified_df.collect()] == [51]
    assert fetched_pairs == {(51, 50)}


def test_match_mask_covers_aligned_words_unless_match_may_extend():
    rng, cases = random.Random(0), []
    for _ in range(3_000):
        source, similarity = rng.choices(range(1, 40), k=60), rng.random()
        copy_mask = [rng.random() < similarity * 0.95**pos for pos in range(60)]
        cases.append(
            (
                [
                    w if copied else rng.randrange(1, 40)
                    for w, copied in zip(source, copy_mask)
                ],
                source,
            )
        )
    target_contexts, source_contexts = np.uint8(cases).transpose(1, 0, 2)[:, :, :32]
    match_mask, may_extend = screening._compare_contexts(
        target_contexts, source_contexts, sight=23
    )
    assert 0 < may_extend.mean() < 0.5
    for case in np.flatnonzero(~may_extend):
        target, source = ([100, 101, 102, 103, *words] for words in cases[case])
        runs = chaining.align(target, source, 0, 0, longest_gap=20)
        aligned = {pos - 4 for run in runs for pos in range(max(run.start, 4), run.end)}
        assert aligned <= set(np.flatnonzero(match_mask[case]))
