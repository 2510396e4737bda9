"""Tests that reloads shuffle only rows that may change and avoid extra scans for row counts."""

import re
from collections import Counter
from datetime import date

import pytest

from ratehouse.operators import day_blocks
from ratehouse.plans import upkeep
from ratehouse.plans.queries import backfill_in_place, workflow_restart
from ratehouse.plans.tables import RAW_MONTH_PARTITION
from ratehouse.registry import STREAM_JOBS
from ratehouse.sources import warehouse as tables
from ratehouse.streaming.layers import SilverUpsert
from ratehouse.streaming.state import MicroBatch
from tests.support import (
    create_input_df,
    instant,
    large_table_paths,
    make_payload,
    get_physical_plan,
    collect_sorted_rows,
    write_datasets,
)

FIRST, SECOND = "01/01/2020", "02/01/2020"
RATES = tables.TableSpec("rates", "year int, name string", ("year", "name"), "year")


def make_upload(upload_id, series, year, *records):
    return (
        upload_id,
        series,
        f"/raw/{series}.json",
        instant(f"{year}-06-01"),
        make_payload(*records),
    )


# These uploads and their data quality issues are synthetic test data.
UPLOADS = [
    make_upload(1, "once", 2024, (FIRST, "1")),
    make_upload(2, "revised", 2024, (FIRST, "1")),
    make_upload(3, "revised", 2025, (FIRST, "1.0"), (SECOND, "2")),
    make_upload(4, "copied", 2024, (FIRST, "4")),
    make_upload(4, "copied", 2024, (FIRST, "4")),
    make_upload(5, "mended", 2024),
    make_upload(6, "mended", 2025, (FIRST, "6")),
    make_upload(7, "spoilt", 2024, (FIRST, "7")),
    make_upload(8, "spoilt", 2025, (FIRST, "8"), (SECOND, "n/a")),
    make_upload(9, "refused", 2024, (FIRST, "9")),
    make_upload(10, "refused", 2025, (FIRST, "10"), (None, "10")),
    make_upload(11, None, 2024, (FIRST, "11")),
]


def spy_on_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


@pytest.fixture
def counting_scans(spark, monkeypatch):
    """Return a function that lists the per-partition row count DataFrames collected so far."""
    collect_calls = spy_on_calls(monkeypatch, type(spark.range(0)), "collect")
    return lambda: [df for (df,) in collect_calls if df.columns == ["part", "count"]]


def test_backfill_checks_only_replaced_files_for_revisions(
    spark, tmp_path, monkeypatch
):
    revision_calls = spy_on_calls(monkeypatch, upkeep, "with_ignored_revisions")
    result = backfill_in_place(spark, write_datasets(tmp_path, {"raw_files": UPLOADS}))
    assert collect_sorted_rows(result) == [
        ("copied", date(2020, 1, 1), 4, 1, None),
        ("mended", date(2020, 1, 1), 6, 2, None),
        ("once", date(2020, 1, 1), 1, 1, None),
        ("refused", date(2020, 1, 1), 9, 1, None),
        ("revised", date(2020, 1, 1), 1, 1, "1.0"),
        ("revised", date(2020, 1, 2), 2, 2, None),
        ("spoilt", date(2020, 1, 1), 7, 1, "8"),
    ]
    ((bronze_df, files_df),) = revision_calls
    assert ("once",) not in collect_sorted_rows(
        bronze_df, "series_name"
    ) + collect_sorted_rows(files_df, "series_name")


def test_insert_shuffles_only_blocks_with_new_rows(spark, warehouse, monkeypatch):
    spec = tables.TableSpec(
        "records", "name string, data string", ("name", "data"), RAW_MONTH_PARTITION
    )
    existing_rows = [
        (name, day) for name in ("a", "b", "c", None) for day in (FIRST, "")
    ]
    new_rows = [(None, SECOND), ("a", None)]
    table = warehouse.table(spec)
    table.stage_insert(spark.createDataFrame(existing_rows, spec.columns)).publish()

    merge_calls = spy_on_calls(monkeypatch, tables, "marked_rows")
    with large_table_paths(spark):
        table.stage_insert(
            spark.createDataFrame(existing_rows * 2 + new_rows, spec.columns)
        ).publish()
    assert Counter(table.read().collect()) == Counter(existing_rows + new_rows)
    ((shuffled_df, *_),) = merge_calls
    assert set(shuffled_df.select(*spec.key).collect()) == {(None, FIRST), *new_rows}


@pytest.mark.parametrize("stage", ["stage_insert", "stage_upsert"])
@pytest.mark.parametrize(("room", "scans"), [(10, 0), (2, 1)])
def test_merge_scans_for_partitions_only_when_tracking_limit_is_exceeded(
    spark, warehouse, counting_scans, monkeypatch, stage, room, scans
):
    monkeypatch.setattr(tables, "MOST_TALLIED_PARTITIONS", room)
    existing_rows = [(2022, "a"), (2023, "a"), (2024, None), (None, "a")]
    incoming_rows = [(2023, "a"), (2024, None), (2024, "b"), (None, "a")]
    table = warehouse.table(RATES)
    for rows in (existing_rows, incoming_rows):
        getattr(table, stage)(spark.createDataFrame(rows, RATES.columns)).publish()
    assert len(counting_scans()) == scans
    getattr(table, stage)(spark.createDataFrame([], RATES.columns)).publish()
    assert Counter(table.read().collect()) == Counter({*existing_rows, *incoming_rows})


def test_restart_reuses_bronze_counts_from_audit(spark, tmp_path):
    invalid_upload = make_upload(12, "invalid", 2025, (FIRST, "n/a"))
    result = workflow_restart(
        spark, write_datasets(tmp_path, {"raw_files": [*UPLOADS, invalid_upload]})
    )
    assert collect_sorted_rows(result) == [
        ("copied", 1, 1, 1, 4),
        ("invalid", 1, 0, 0, None),
        ("mended", 1, 0, 1, 6),
        ("once", 1, 1, 1, 1),
        ("refused", 1, 1, 1, 9),
        ("revised", 2, 1, 2, 3),
        ("spoilt", 2, 1, 1, 7),
    ]
    assert not any("/bronze/" in file for file in result.inputFiles())


@pytest.mark.parametrize(("most_rows", "is_sampled"), [(1000, False), (2, True)])
def test_batch_is_sampled_only_when_block_may_exceed_row_limit(
    spark, warehouse, counting_scans, monkeypatch, most_rows, is_sampled
):
    def make_record(series, day, value, year):
        return series, day, value, "/raw/rates.json", instant(f"{year}-06-01")

    # The invalid records are synthetic test data.
    batches = [
        [
            *[make_record("a", FIRST, "2", 2025)] * 3,
            make_record(None, FIRST, "3", 2024),
        ],
        [make_record("a", None, "1", 2024), make_record("a", SECOND, "n/a", 2024)],
        [make_record("a", FIRST, "1", 2024), make_record(None, FIRST, "4", 2025)],
    ]
    monkeypatch.setattr(day_blocks, "MOST_ROWS_PER_BLOCK", most_rows)
    sample_calls = spy_on_calls(monkeypatch, type(spark.range(0)), "sample")
    job = SilverUpsert(warehouse)
    with large_table_paths(spark):
        for batch_id, rows in enumerate(batches):
            job.apply(
                create_input_df(spark, job.source, rows), MicroBatch("test", batch_id)
            )
    assert any(not df.isEmpty() for df, _ in sample_calls) == is_sampled
    assert all(scan.isEmpty() for scan in counting_scans())
    latest_rows = collect_sorted_rows(
        job.silver.read(), "series_name", "value_pct", "record_count"
    )
    assert latest_rows == [("a", 2, 4), (None, 4, 2)]
    quarantined_rows = collect_sorted_rows(
        job.quarantine.read(), "data", "valor", "date_fault", "value_fault"
    )
    assert quarantined_rows == [
        (SECOND, "n/a", None, "malformed"),
        (None, "1", "missing", None),
    ]


def test_merge_sizes_tiles_from_existing_and_new_row_counts(
    spark, warehouse, monkeypatch
):
    def create_records_df(names, day):
        rows = [
            (name, day, "1", "/raw/rates.json", instant("2025-06-01")) for name in names
        ]
        return create_input_df(spark, "raw_observations", rows)

    job = SilverUpsert(warehouse)
    history_df = create_records_df(map(str, range(200)), FIRST).union(
        create_records_df("a", "01/02/2020")
    )
    job.apply(history_df, MicroBatch("test", 0))
    monkeypatch.setattr(day_blocks, "ROWS_PER_TILE", 29)
    replace_calls = spy_on_calls(monkeypatch, job.silver, "stage_replace")
    with large_table_paths(spark):
        job.apply(
            create_records_df("abc", SECOND).union(
                create_records_df("b", "01/02/2020")
            ),
            MicroBatch("test", 1),
        )
    ((merged_df, _),) = replace_calls
    assert re.search(r"pmod\(xxhash64\(.*, 42\), 8\)", get_physical_plan(merged_df))


@pytest.mark.parametrize("job_type", STREAM_JOBS.values())
def test_empty_batch_writes_no_data(spark, warehouse, job_type):
    job = job_type(
        warehouse, *(create_input_df(spark, name, []) for name in job_type.lookups)
    )
    job.apply(create_input_df(spark, job.source, []), MicroBatch("test", 0))
    stored_tables = [
        table for table in vars(job).values() if isinstance(table, tables.StoredTable)
    ]
    assert not any(table.snapshot().folders for table in stored_tables)
