"""Tests that jobs split raw records across tables without data loss."""

from collections import Counter

import pytest

from ratehouse.plans.records import (
    get_invalid_records,
    get_latest_records,
    get_valid_records,
)
from ratehouse.plans.silver import split_by_validity, upsert_latest
from ratehouse.plans.tables import ARCHIVED_RECORDS, COMPACTED_RECORDS, QUARANTINE
from ratehouse.plans.upkeep import compact_records
from ratehouse.plans.uploads import FILE_KEY
from tests.awkward_data import awkward_tables
from tests.support import create_input_df, instant, collect_sorted_rows


@pytest.fixture
def records(spark):
    superseded = (
        "copy",
        "01/01/2020",
        "0.1",
        "/raw/old/copy.json",
        instant("2019-01-01"),
    )
    rows = [*awkward_tables()["raw_observations"], superseded, superseded]
    return create_input_df(spark, "raw_observations", rows)


def test_every_record_is_either_valid_or_quarantined(warehouse, records):
    valid_df, quarantine_df = (
        table.read() for table in split_by_validity(warehouse, records)
    )
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(
        get_valid_records(records)
    )
    assert valid_df.count() + quarantine_df.count() == records.count()


def test_compaction_archives_whole_files_and_preserves_latest_records(
    warehouse, records
):
    plan = compact_records(warehouse, records)

    compacted_df = warehouse.table(COMPACTED_RECORDS).read()
    archived_df = warehouse.table(ARCHIVED_RECORDS).read()
    assert Counter(
        collect_sorted_rows(compacted_df) + collect_sorted_rows(archived_df)
    ) == Counter(collect_sorted_rows(records))
    assert collect_sorted_rows(get_latest_records(compacted_df)) == collect_sorted_rows(
        get_latest_records(records)
    )
    obsolete_files = collect_sorted_rows(
        plan.filter("action = 'archive'"), *FILE_KEY, "row_count"
    )
    assert (
        collect_sorted_rows(archived_df.groupBy(*FILE_KEY).count())
        == obsolete_files
        != []
    )


def test_upsert_latest_is_idempotent(warehouse, records):
    first_run_rows = collect_sorted_rows(upsert_latest(warehouse, records).read())
    assert (
        collect_sorted_rows(upsert_latest(warehouse, records).read()) == first_run_rows
    )
    assert collect_sorted_rows(
        warehouse.table(QUARANTINE).read()
    ) == collect_sorted_rows(get_invalid_records(records))
