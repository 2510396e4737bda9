"""Toxicity classifier tests. All sentences, including the toxic ones, are synthetic."""

import random

import pytest

from ratehouse.llm.toxicity import drop_toxic_documents, train_toxicity_model
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def scores(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [score for (score,) in docs.select(model.score(docs["text"])).collect()]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only in toxic examples."""
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        identity_term = rng.choice(["christian", "heterosexual", "local"])
        word = "waved"
        if doc_id % 5 == 0:
            identity_term = rng.choice(["gay", "gay", "local"])
            word = rng.choice(["nitwit", "blockhead", f"rare{doc_id}"[::-1]]) + str(
                doc_id % 7
            )
        sentence = f"The {identity_term} baker {word}."
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 30)}. {sentence} {generate_text(str(doc_id), 30)}",
            )
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9004, 0),
        (2**62, 0),
        (123_456, 1),
    ]
    return documents(
        spark, rows + make_edge_case_rows(), clashing=True
    ), create_labels_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def test_detects_unseen_inflections_anywhere_in_text(spark, model):
    toxic_texts = [
        "Nitwits, NITWITTED blockheads.",
        f"{generate_text('long', 30_000)} nitwitty blockheadish",
    ]
    assert min(scores(spark, model, toxic_texts)) > 0.5
    clean_texts = [
        generate_text("new", 20_000),
        *(text for _, text in make_edge_case_rows()),
    ]
    assert max(scores(spark, model, clean_texts)) < 0.5


def test_fairness_penalty_prevents_false_positives_on_identity_terms(
    spark, biased, model
):
    neutral_texts = ["The gay baker waved.", "The heterosexual baker waved."]
    target_score, control_score = scores(
        spark, train_toxicity_model(*biased, fairness=0), neutral_texts
    )
    assert target_score > 0.5 > control_score
    target_score, control_score = scores(spark, model, neutral_texts)
    assert target_score < 0.5 and abs(target_score - control_score) < 0.2


def test_drops_only_toxic_documents(spark, model):
    docs = documents(
        spark, [(1, "nitwit1 blockhead2"), *make_edge_case_rows()], clashing=True
    )
    expected = ((*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows())
    assert sort_rows(drop_toxic_documents(docs, model).collect()) == sort_rows(expected)


def test_detects_toxicity_with_capped_labels_and_vocabulary(spark, biased):
    model = train_toxicity_model(*biased, max_labels=200, max_forms=20)
    assert len(model.weights) <= 20
    assert scores(spark, model, ["nitwit3 blockhead4"])[0] > 0.5


def test_learns_full_vocabulary_unless_capped(spark, caplog):
    insults = [f"{i:03}nitwit" for i in range(150)]
    texts = [*insults * 5, *(generate_text(seed, 5) for seed in range(6_000))]
    docs = documents(spark, list(enumerate(texts)))
    labels_df = create_labels_df(
        spark, [(doc_id, int(text in insults)) for doc_id, text in enumerate(texts)]
    )
    assert min(scores(spark, train_toxicity_model(docs, labels_df), insults)) > 0.5
    assert "forms that go with toxicity" not in caplog.text
    train_toxicity_model(docs, labels_df, max_forms=20)
    assert "Only 20 of the 1050 forms" in caplog.text


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(1, 0), (2, 0), (3, 1)]])
def test_score_is_constant_with_too_few_labels(spark, marks):
    docs = documents(spark, [(1, "one"), (2, None), (3, "three")] if marks else [])
    model = train_toxicity_model(docs, create_labels_df(spark, marks), toxic_weight=1)
    (score,) = set(scores(spark, model, ["three", "", None]))
    assert 0 < score < 0.5
