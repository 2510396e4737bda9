"""Parse, validate and deduplicate raw records."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ratehouse.functions.parsing import date_fault, parse_date, parse_rate, rate_fault
from ratehouse.operators.columns import with_columns_once
from ratehouse.operators.merge import first_per_key, last_per_key
from ratehouse.operators.ordered import AddNeighbours, over_histories
from ratehouse.plans.tables import OBSERVATION_KEY, RECORD_KEY

DELIVERY_KEY = ("series_name", "source_file", "ingested_at")
ARRIVAL_ORDER = ("ingested_at", "source_file", "value_pct")
# The struct sorts in arrival order, so min and max return a key's first and last record.
ARRIVAL_STRUCT = f"struct({', '.join(ARRIVAL_ORDER)})"
IS_VALID = "(reference_date IS NOT NULL AND value_pct IS NOT NULL)"


def with_typed_columns(records_df: DataFrame) -> DataFrame:
    """Add ``reference_date`` and ``value_pct``, each null where its raw string is malformed.

    A DataFrame that already has both columns is returned unchanged.
    """
    if {"reference_date", "value_pct"} <= set(records_df.columns):
        return records_df
    return with_columns_once(
        records_df, reference_date=parse_date("data"), value_pct=parse_rate("valor")
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the records whose date and value both parse, with typed columns."""
    valid_df = with_typed_columns(records_df).filter(IS_VALID)
    return valid_df.select(*OBSERVATION_KEY, "value_pct", "source_file", "ingested_at")


def get_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return the raw records that fail to parse, adding ``date_fault`` and ``value_fault``."""
    return (
        with_typed_columns(records_df)
        .filter(f"NOT {IS_VALID}")
        .select(
            *records_df.columns,
            date_fault("data", "reference_date").alias("date_fault"),
            rate_fault("valor", "value_pct").alias("value_fault"),
        )
    )


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each series and date, by arrival order."""
    return last_per_key(get_valid_records(records_df), OBSERVATION_KEY, ARRIVAL_ORDER)


def transform_per_observation(
    records_df: DataFrame, transform: Callable[[DataFrame, AddNeighbours], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the valid records of each series and date, handling skewed keys."""
    keys_df = records_df.withColumn("reference_date", parse_date("data"))
    return over_histories(
        get_valid_records(records_df), OBSERVATION_KEY, transform, counted=keys_df
    )


def deduplicate_bronze_records(records_df: DataFrame) -> DataFrame:
    """Keep the first complete record for each key, as an insert-only merge would."""
    complete_df = records_df.filter("data IS NOT NULL AND valor IS NOT NULL")
    return first_per_key(complete_df, RECORD_KEY, ["ingested_at", "valor"])
