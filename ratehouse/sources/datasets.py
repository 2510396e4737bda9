"""Input datasets, each stored as a Parquet file or folder under a common data directory.

raw_files         Every upload of a series file, with its full payload (null if the file is missing).
raw_observations  Log of unvalidated records as read from files. May contain duplicates.
silver_rates      Typed table produced by previous loads, with one row per series and date.
series_catalog    Each series' kind (interest or inflation), market and successor.
series_pairs      Pairs of interest and inflation series to compare.
business_days     Dates on which a daily rate is expected.
holdings          Amounts that accrue a pair's interest; the end date is null for open holdings.

Rates are in percent, timestamps are in UTC, and names are matched exactly.
"""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.sources.task_sizes import tune_task_sizes

SCHEMAS = {
    "raw_files": (
        "upload_id bigint, series_name string, source_file string, uploaded_at timestamp, "
        "payload string"
    ),
    "raw_observations": (
        "series_name string, data string, valor string, source_file string, ingested_at timestamp"
    ),
    "silver_rates": (
        "series_name string, reference_date date, value_pct decimal(18,8), source_file string, "
        "updated_at timestamp"
    ),
    "series_catalog": (
        "series_name string, kind string, market string, title string, replaced_by string"
    ),
    "series_pairs": "pair_id bigint, interest_series string, inflation_series string",
    "business_days": "business_date date",
    "holdings": (
        "holding_id bigint, account_id bigint, pair_id bigint, start_date date, end_date date, "
        "principal decimal(18,2)"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with an explicit schema to avoid a schema inference job.

    Reading a large dataset lowers the session's partition sizes; see :func:`tune_task_sizes`.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )
    tune_task_sizes(df)
    return df


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple datasets and return them in the given order."""
    return [read_dataset(spark, data_dir, name) for name in names]
