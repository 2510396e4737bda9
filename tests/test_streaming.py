"""Tests for micro-batch processing and failure recovery in the streaming jobs."""

import uuid
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ratehouse.cli import main
from ratehouse.plans.config import Config
from ratehouse.registry import STREAM_JOBS
from ratehouse.sources.warehouse import StoredTable
from ratehouse.streaming.layers import GoldRefresh
from ratehouse.streaming.monitors import RevisionAlerts, SilentSeries
from ratehouse.streaming.runner import start
from ratehouse.streaming.state import MicroBatch
from tests.support import (
    MONTHS,
    create_arrow_table,
    create_input_df,
    instant,
    make_payload,
    collect_sorted_rows,
    run_concurrently,
    spelt,
)

# Maps each job to its output table and the reference SQL for the expected contents.
EXPECTED_OUTPUTS = {
    "bronze": ("file_manifest", "stream_bronze_files"),
    "silver": ("silver_live", "stream_silver_upsert"),
    "gold": ("gold_live", "stream_gold_refresh"),
    "quality": ("daily_quality", "stream_quality_windows"),
    "revisions": ("revision_alerts", "stream_revision_alerts"),
    "silences": ("silences", "stream_silent_series"),
}


def day(offset):
    return instant("2024-01-01") + timedelta(days=offset)


def make_record(series, value, timestamp):
    return series, "01/01/2020", value, f"/raw/{series}.json", timestamp


def apply_batch(spark, job, batch_id, *rows):
    job.apply(create_input_df(spark, job.source, rows), MicroBatch("test", batch_id))


def fail_after_next_publish(table):
    def switch_and_fail(snapshot):
        del table.switch_to
        table.switch_to(snapshot)
        raise ConnectionError("the cluster went away")

    table.switch_to = switch_and_fail


def test_revision_alert_is_raised_and_cleared(spark, warehouse):
    job = RevisionAlerts(warehouse)
    apply_batch(
        spark,
        job,
        0,
        make_record("rate", "1", day(1)),
        make_record("rate", "1.2", day(2)),
    )
    assert collect_sorted_rows(job.alerts.read(), "latest_value_pct") == [
        (Decimal("1.2"),)
    ]
    apply_batch(spark, job, 1, make_record("rate", "1.1", day(3)))
    assert job.alerts.read().isEmpty()
    with pytest.raises(ValueError, match="reset"):
        apply_batch(spark, job, 0, make_record("rate", "5", day(4)))


def test_late_record_splits_or_removes_delivery_gap(spark, warehouse):
    job = SilentSeries(warehouse)
    apply_batch(
        spark,
        job,
        0,
        *(make_record("rate", None, day(offset)) for offset in (0, 140, 300)),
    )
    apply_batch(
        spark, job, 1, *(make_record("rate", None, day(offset)) for offset in (70, 220))
    )
    closed_gaps = [("rate", day(140), day(220)), ("rate", day(220), day(300))]
    assert collect_sorted_rows(job.silences.read()) == closed_gaps
    apply_batch(spark, job, 2, make_record("other", None, day(371)))
    assert collect_sorted_rows(job.silences.read()) == [
        *closed_gaps,
        ("rate", day(300), None),
    ]


def test_revised_observation_replaces_previous_value_in_gold(spark, warehouse):
    def make_observation(series, value, timestamp):
        return (
            series,
            date(2020, 1, 1),
            Decimal(value),
            f"/raw/{series}.json",
            timestamp,
        )

    job = GoldRefresh(
        warehouse, create_input_df(spark, "series_pairs", [(1, "rate", "prices")])
    )
    apply_batch(
        spark,
        job,
        0,
        make_observation("rate", 1, day(1)),
        make_observation("prices", 0, day(1)),
    )
    apply_batch(
        spark,
        job,
        1,
        make_observation("rate", 3, day(2)),
        make_observation("prices", 9, day(0)),
    )
    assert collect_sorted_rows(job.gold.read(), "real_interest_month_pct") == [(3,)]


class TestOneRowBatch:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark):
        def make_source_row(source, series_index, month):
            name = f"rate{series_index}"
            timestamp = instant(month.isoformat())
            return {
                "raw_files": (
                    series_index,
                    name,
                    f"/raw/{name}.json",
                    timestamp,
                    make_payload((spelt(month), "1")),
                ),
                "raw_observations": (
                    name,
                    spelt(month),
                    str(month.day),
                    f"/raw/{name}.json",
                    timestamp,
                ),
                "silver_rates": (
                    name,
                    month,
                    Decimal(month.day),
                    f"/raw/{name}.json",
                    timestamp,
                ),
            }[source]

        def run_job(name):
            warehouse = Config("spark_catalog", f"test_{uuid.uuid4().hex}").warehouse(
                spark
            )
            job_type = STREAM_JOBS[name]
            lookups = {"series_pairs": [(1, "rate0", "rate1")], "series_catalog": []}
            job = job_type(
                warehouse,
                *(create_input_df(spark, t, lookups[t]) for t in job_type.lookups),
            )
            tables = [
                table for table in vars(job).values() if isinstance(table, StoredTable)
            ]
            history = (
                make_source_row(job.source, n, month)
                for n in range(6)
                for month in MONTHS[:4]
            )
            apply_batch(spark, job, 0, *history)
            folders_before = [set(table.snapshot().folders) for table in tables]
            apply_batch(
                spark, job, 1, make_source_row(job.source, 0, MONTHS[3].replace(day=9))
            )
            return folders_before, [set(table.snapshot().folders) for table in tables]

        return run_concurrently(request, run_job)

    @pytest.mark.parametrize("name", STREAM_JOBS)
    def test_rewrites_at_most_one_partition_per_table(self, results, name):
        folders_before, folders_after = results[name].result()
        assert max(map(len, folders_before)) >= 4
        assert (
            max(len(new - old) for old, new in zip(folders_before, folders_after)) == 1
        )


def test_cli_resumes_stream_from_checkpoint(spark, config, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    command = ["stream", "silver", str(input_dir), str(tmp_path / "progress")]
    for index, value in enumerate(["1", "2"]):
        rows = [
            make_record("rate", value, day(index)),
            make_record("rate", "", day(index)),
        ]
        pq.write_table(
            create_arrow_table("raw_observations", rows), input_dir / f"{index}.parquet"
        )
        assert main([*command, "--schema", config.schema]) == 0

    silver_df = spark.table(f"{config.schema}.silver_live")
    assert collect_sorted_rows(silver_df, "value_pct", "record_count") == [(2, 2)]
    assert spark.table(f"{config.schema}.quarantine_live").count() == 2
