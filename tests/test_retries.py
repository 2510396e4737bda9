"""Tests that retries after mid-task failures leave no lost, duplicate or partially written rows."""

import pytest
from pyspark import TaskContext

from ratehouse.plans.tables import SILVER
from ratehouse.sources.datasets import read_dataset
from ratehouse.sources.raw_folders import land_uploads, read_raw_folders
from tests.support import assert_same_table, session_settings


@pytest.fixture(autouse=True)
def small_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield


@pytest.fixture
def dying_once(tmp_path_factory):
    """Yield a DataFrame wrapper that fails each task's first attempt after emitting some rows."""
    failure_marker_dir = tmp_path_factory.mktemp("deaths")

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and task_context.attemptNumber() == 0:
                (failure_marker_dir / str(task_context.taskAttemptId())).touch()
                raise ConnectionError("the executor went away")
            yield batch

    yield lambda df: df.repartition(3).mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_marker_dir.iterdir())


def test_land_uploads_recovers_from_task_failure(
    spark, awkward_dir, tmp_path, dying_once
):
    uploads_df = read_dataset(spark, awkward_dir, "raw_files")
    land_uploads(dying_once(uploads_df), str(tmp_path), keep_versions=True)
    assert_same_table(
        read_raw_folders(spark, [str(tmp_path)]).toArrow(), uploads_df.toArrow()
    )


def test_upsert_recovers_from_task_failure(spark, awkward_dir, warehouse, dying_once):
    df = read_dataset(spark, awkward_dir, "silver_rates").filter(
        "year(reference_date) > 2021"
    )
    table = warehouse.table(SILVER)
    table.stage_replace(df.filter("value_pct > 0.3")).publish()
    table.stage_upsert(dying_once(df.filter("value_pct < 0.5"))).publish()
    assert_same_table(table.read().toArrow(), df.toArrow())
