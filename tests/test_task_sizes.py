import pytest

from ratehouse.sources import task_sizes
from ratehouse.sources.datasets import read_dataset
from tests.support import get_physical_plan, collect_sorted_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_large_table_uses_more_partitions_and_returns_same_rows(
    spark, awkward_dir, monkeypatch
):
    session = spark.newSession()
    baseline_rows = collect_sorted_rows(
        read_dataset(session, awkward_dir, "silver_rates")
    )
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == spark.conf.get(
        MAX_PARTITION_BYTES_KEY
    )

    monkeypatch.setattr(task_sizes, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(task_sizes, "SPLIT_BYTES", 500)
    monkeypatch.setitem(task_sizes.MAX_BYTES_SETTINGS, MAX_PARTITION_BYTES_KEY, 500)
    df = read_dataset(session, awkward_dir, "silver_rates")
    num_partitions = task_sizes.estimate_size_bytes(df) // 500
    assert df.rdd.getNumPartitions() >= num_partitions > 8
    assert f", {num_partitions})" in get_physical_plan(
        df.groupBy("series_name").count()
    )
    assert collect_sorted_rows(df) == baseline_rows


@pytest.mark.parametrize("name", task_sizes.MAX_BYTES_SETTINGS)
def test_size_limit_is_lowered_but_never_raised(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(task_sizes, "SMALL_TABLE_BYTES", 0)
    session = spark.newSession()
    for configured, expected in (
        ("1g", str(task_sizes.MAX_BYTES_SETTINGS[name])),
        ("1k", "1k"),
    ):
        session.conf.set(name, configured)
        read_dataset(session, awkward_dir, "raw_files")
        assert session.conf.get(name) == expected
