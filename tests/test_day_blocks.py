from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ratehouse.operators import day_blocks, merge
from ratehouse.operators.audit import count_hashed_keys
from tests.support import large_table_paths, get_physical_plan, spelt

KEY_COLUMNS = ("name", "data")
DATES = [date(1970, 1, 1) + timedelta(days) for days in range(-70, 70)]
# The malformed dates are synthetic test data.
DATE_STRINGS = [
    *map(spelt, DATES),
    "",
    "01",
    "1",
    "/01/1970",
    "63/01/1970",
    "00/01/1970",
    "+1/01/1970",
]


@pytest.fixture(
    params=[("date", DATES), ("string", DATE_STRINGS)], ids=["dates", "texts"]
)
def keys(request, spark):
    """Yield distinct key rows and a function that builds a DataFrame from such rows."""
    data_type, days = request.param
    rows = [(name, day) for name in ("a", None) for day in [*days, None]]
    with large_table_paths(spark):
        yield rows, lambda key_rows: spark.createDataFrame(
            key_rows, f"name string, data {data_type}"
        )


def test_large_merge_matches_keys_exactly_using_bitmaps(keys):
    rows, create_df = keys
    matched_df = merge.get_matched_rows(
        create_df(rows), create_df(rows[::3]), KEY_COLUMNS
    )
    assert "bit_or" in get_physical_plan(matched_df)
    assert Counter(matched_df.collect()) == Counter(rows[::3])
    unmatched_df = merge.unseen(create_df(rows[::2]), create_df(rows), KEY_COLUMNS)
    assert Counter(unmatched_df.collect()) == Counter(rows[1::2])


def test_audit_aggregates_by_block_and_detects_duplicates(keys):
    rows, create_df = keys
    blocks = count_hashed_keys(create_df([*rows[:140], rows[5]]), KEY_COLUMNS).collect()
    assert len(blocks) <= 6
    assert [
        sum(block[name] for block in blocks) for name in ("row_count", "_keys")
    ] == [141, 140]


@pytest.mark.parametrize(("most_rows", "by_block"), [(1000, True), (10, False)])
def test_repartitions_by_block_unless_a_block_is_too_large(
    keys, monkeypatch, most_rows, by_block
):
    rows, create_df = keys
    monkeypatch.setattr(day_blocks, "MOST_ROWS_PER_BLOCK", most_rows)
    counts_df = day_blocks.aggregate_by_key(
        create_df(rows + rows[::7]), KEY_COLUMNS, F.count("*")
    )
    assert ("REPARTITION_BY_COL" in get_physical_plan(counts_df)) == by_block
    assert {row[:2]: row[2] for row in counts_df.collect()} == Counter(rows + rows[::7])
