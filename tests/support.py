"""Helpers for building inputs and comparing results."""

import io
import json
import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratehouse.operators import merge, skew
from ratehouse.sources.datasets import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,8)": pa.decimal128(18, 8),
}
# This column is a product of many factors stored as a decimal, so its last digit may differ.
APPROXIMATE_DECIMAL_COLUMN = "real_interest_accumulated_12m_pct"


def month_range(first_year, last_year):
    years = range(first_year, last_year + 1)
    return [date(year, month, 1) for year in years for month in range(1, 13)]


MONTHS = month_range(2020, 2024)


def spelt(day):
    """Format a date as ``dd/MM/yyyy``, as in the source data."""
    return f"{day.day:02}/{day.month:02}/{day.year:04}"


def instant(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_payload(*records, **json_options):
    """Serialize ``(data, valor)`` records as the JSON content of a series file."""
    return json.dumps(
        [{"data": data, "valor": valor} for data, valor in records], **json_options
    )


def create_arrow_table(name, rows):
    columns = re.findall(r"(\w+) (\S+?)(?:, |$)", SCHEMAS[name])
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_input_df(spark, name, rows):
    """Create a DataFrame with the schema of the named input dataset."""
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def make_silver_rows(values_by_series, months=MONTHS):
    """Build ``silver_rates`` rows from each series' values, one per month."""
    return [
        (
            name,
            month,
            Decimal(f"{value:.8f}"),
            f"/raw/{name}.json",
            instant("2025-01-01"),
        )
        for name, values in values_by_series.items()
        for month, value in zip(months, values)
    ]


def write_datasets(data_dir, tables):
    """Write all input datasets, empty unless given in ``tables``, and return the directory."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = _normalize_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(name, *pair), [
                    t.slice(i, 1).to_pylist() for t in (actual, expected)
                ]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_concurrently(request, job):
    """Run ``job(name)`` concurrently for the selected tests of a class parametrized by ``name``.

    Return the futures keyed by name. On small data a single job leaves most cores idle, so
    running several at once is much faster.
    """
    tests = [item for item in request.session.items if item.cls is request.cls]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job, name) for name in names}


@contextmanager
def large_table_paths(spark):
    """Force large-table code paths by disabling broadcast joins and lowering the salting threshold."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(skew, "ROWS_PER_SALT", 4)
        patch.setattr(merge, "MOST_BROADCAST_ROWS", 0)
        yield


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}

    def apply_settings(values):
        for name, value in values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    apply_settings(settings)
    try:
        yield
    finally:
        apply_settings(original_settings)


def _normalize_table(table):
    def normalize_field(field):
        is_tz_aware = pa.types.is_timestamp(field.type) and field.type.tz
        return field.name, ARROW_TYPES["timestamp"] if is_tz_aware else field.type

    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.cast(pa.schema(map(normalize_field, table.schema)))


def _values_match(column, actual, expected):
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    if column == APPROXIMATE_DECIMAL_COLUMN:
        return abs(actual - expected) <= Decimal("1e-8")
    return actual == expected
