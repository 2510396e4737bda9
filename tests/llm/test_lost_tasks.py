"""Check that results are unchanged when tasks fail mid-write and are retried."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from ratehouse.llm import hash_arrays, task_files, token_files
from ratehouse.llm.kneser_ney import train_language_model
from tests.llm.corpus import documents, generate_text, sort_rows


@pytest.fixture
def docs(spark):
    return documents(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(50)]
    )


@pytest.fixture
def dying_writers(monkeypatch, tmp_path):
    """Yield a function that makes each task's first attempt fail before committing a file."""
    new_file = task_files.new_file

    @contextmanager
    def failing_new_file(uri):
        with new_file(uri) as stream:
            yield stream
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor went away")

    def inject_failures():
        for module in (hash_arrays, token_files):
            monkeypatch.setattr(module, "new_file", failing_new_file)

    yield inject_failures
    assert list(tmp_path.rglob("*.tmp"))


def test_token_files_are_unchanged_by_task_retries(
    spark, docs, tmp_path, dying_writers, tokenizer_file
):
    def round_trip(subdir):
        token_files.write_token_files(docs, str(tmp_path / subdir))
        return sort_rows(
            token_files.read_token_files(spark, str(tmp_path / subdir)).collect()
        )

    baseline = round_trip("first")
    dying_writers()
    assert round_trip("second") == baseline


def test_language_model_is_unchanged_by_task_retries(docs, tmp_path, dying_writers):
    def train_and_score(subdir):
        model = train_language_model(docs, str(tmp_path / subdir), waves=1)
        return docs.select(model.score(docs["text"])).collect()

    baseline = train_and_score("first")
    dying_writers()
    assert train_and_score("second") == baseline
