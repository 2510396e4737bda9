"""Check the corpus queries on sample tables against reference SQL, brute force or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from ratehouse.llm.__main__ import QUERIES, main
from ratehouse.sqltext import load_sql
from tests.llm import test_kneser_ney, test_nearest_neighbours, test_suffix_dedup
from tests.llm.corpus import sort_rows, split_words
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def results(spark, sample_dir, tokenizer_file):
    with ThreadPoolExecutor(5) as pool:
        tables = pool.map(
            lambda query: query(spark, sample_dir).toArrow(), QUERIES.values()
        )
        return dict(zip(QUERIES, tables))


@pytest.fixture(scope="module")
def lookup(sample_dir):
    def read_mapping(table_name, key_col, value_col):
        return dict(
            rows(
                pq.read_table(
                    f"{sample_dir}/{table_name}.parquet", columns=[key_col, value_col]
                )
            )
        )

    return read_mapping


@pytest.fixture(scope="module")
def texts(lookup):
    return {
        doc_id: text or ""
        for doc_id, text in sorted(lookup("documents", "doc_id", "text").items())
    }


def rows(table):
    return sorted(zip(*table.to_pydict().values()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def get_fold_index(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", ["near_duplicate_groups", "benchmark_contamination"])
def test_query_matches_reference_sql(results, sample_dir, name):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_table(results[name], conn.sql(load_sql(name)).to_arrow_table())


def test_nearest_embeddings_have_high_recall(results, lookup):
    sorted_rows = sorted(lookup("embeddings", "vec_id", "embedding").items())
    ids, vectors = map(np.array, zip(*(row for row in sorted_rows if row[1])))
    expected = {
        (ids[query], ids[neighbour])
        for query in np.flatnonzero(ids % 50 == 0)
        for neighbour in test_nearest_neighbours.brute_force_neighbours(
            vectors, vectors[query], query, 5
        )[0]
    }
    actual = {
        (query, neighbour)
        for query, _, neighbour, _ in rows(results["nearest_embeddings"])
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_token_ids_match_reference_tokenizer(results, texts, ids_of):
    expected_file_rows = []
    expected_bpe_rows = []
    start = 0
    for doc_id, text in texts.items():
        ids = np.array([*ids_of(text), 0], "<u4")
        expected_file_rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
        expected_bpe_rows.append(
            (doc_id, len(ids) - 1, sha256(ids[:-1]), sha256(text.encode()))
        )
        start += len(ids)
    assert rows(results["token_file_round_trip"]) == expected_file_rows
    assert rows(results["bpe_round_trip"]) == expected_bpe_rows


def test_each_fifty_word_window_remains_in_at_most_one_document(results, texts):
    doc_ids_by_window = defaultdict(set)
    for row in results["fuzzy_passage_removal"].to_pylist():
        text = bytearray(texts[row["doc_id"]].encode())
        for passage in row["passages"]:
            start, end = passage["start"], passage["end"]
            removed_words = texts[row["doc_id"]].encode()[start:end].lower().split()
            source_words = set(split_words(texts[passage["source_id"]]))
            assert passage["source_id"] < row["doc_id"] and len(removed_words) >= 50
            assert sum(word in source_words for word in removed_words) >= 0.8 * len(
                removed_words
            )
            text[start:end] = b"\xff" * (end - start)
        assert (row["text"] or "") == text.replace(b"\xff", b"").decode()
        for words in (
            segment.split() for segment in re.split(b"\xff+", bytes(text).lower())
        ):
            for start in range(len(words) - 49):
                doc_ids_by_window[hash(tuple(words[start : start + 50]))].add(
                    row["doc_id"]
                )
    assert max(map(len, doc_ids_by_window.values())) == 1


def test_repeated_byte_removal_matches_brute_force(results, texts):
    expected = test_suffix_dedup.brute_force_suffix_dedup(list(texts.items()), 200)
    actual = rows(results["repeated_byte_removal"])
    assert sort_rows(actual) == sort_rows(
        (*counts, sha256(kept_bytes)) for *counts, kept_bytes in expected
    )


def test_toxicity_scores_predict_held_out_labels(results, lookup):
    labels = lookup("labels", "doc_id", "toxic")
    outcomes = []
    for doc_id, held_out, score, predicted in rows(results["toxicity_scores"]):
        assert held_out == (get_fold_index(doc_id, 5) == 0) and predicted == (
            0.5 <= score <= 1
        )
        if held_out and labels.get(doc_id) is not None:
            outcomes.append((labels[doc_id], predicted))
    assert np.mean([predicted for label, predicted in outcomes if label]) >= 0.6
    assert np.mean([predicted for label, predicted in outcomes if not label]) <= 0.02


def test_page_texts_match_article_content(results, lookup):
    pages = lookup("pages", "page_id", "html")
    for page_id, _, text, n_chars in rows(results["page_texts"]):
        page = pages.pop(page_id) or ""
        article = "".join(re.findall("(?s)<article>(.*?)(?:</article>|$)", page))
        blocks = re.split("</?(?:p|h1)>", re.sub("<br?>", " ", article))
        blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        assert text == "\n\n".join(filter(None, blocks)) and n_chars == len(text)
    assert not pages


def test_language_model_scores_match_reference_model(results, texts):
    train_texts = [
        text for doc_id, text in texts.items() if get_fold_index(doc_id, 7) != 2
    ]
    reference = test_kneser_ney.ReferenceModel(train_texts, order=3)
    actual = rows(results["language_model_scores"])
    total_tokens = reference.frequency.total()
    assert [row[0] for row in actual] == list(texts)
    for doc_id, held_out, n_tokens, n_known, train_tokens, *scores in actual:
        assert (held_out, train_tokens) == (
            get_fold_index(doc_id, 7) == 2,
            total_tokens,
        )
        assert (n_tokens, n_known, *scores) == pytest.approx(
            reference.scores(texts[doc_id]), rel=1e-9
        )


def test_cli_writes_query_result(spark, sample_dir, tmp_path, results):
    main(["page_texts", sample_dir, str(tmp_path / "texts")])
    assert rows(pq.read_table(tmp_path / "texts")) == rows(results["page_texts"])
