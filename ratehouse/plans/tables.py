"""Table definitions. Each layer is one table for all series, partitioned by observation month.

New and revised observations are mostly recent, so a routine load touches one or two partitions.
"""

from ratehouse.sources.datasets import SCHEMAS
from ratehouse.sources.warehouse import TableSpec

SERIES_BUCKETS = 32


def month_partition(date_column: str) -> str:
    """Return the SQL expression for a date's ``yyyyMM`` partition, or 0 if it is out of range."""
    return _valid_month_or_zero(f"year({date_column}) * 100 + month({date_column})")


def _valid_month_or_zero(month_expr: str) -> str:
    return f"if({month_expr} BETWEEN 197001 AND 209912, {month_expr}, 0)"


RECORD_KEY = ("series_name", "data", "source_file")
OBSERVATION_KEY = ("series_name", "reference_date")
RAW_MONTH_PARTITION = _valid_month_or_zero(
    "try_cast(concat(substr(data, 7), substr(data, 4, 2)) AS int)"
)
MONTH_PARTITION = month_partition("reference_date")
SERIES_PARTITION = f"pmod(xxhash64(series_name), {SERIES_BUCKETS})"

BRONZE = TableSpec(
    "bronze",
    f"{SCHEMAS['raw_observations']}, upload_id bigint, uploaded_at timestamp",
    RECORD_KEY,
    RAW_MONTH_PARTITION,
)
SILVER = TableSpec("silver", SCHEMAS["silver_rates"], OBSERVATION_KEY, MONTH_PARTITION)
GOLD = TableSpec(
    "gold",
    "pair_id bigint, reference_month date, interest_avg_month_pct decimal(18,8), "
    "inflation_month_pct decimal(18,8), real_interest_month_pct decimal(18,8), "
    "real_interest_accumulated_12m_pct decimal(18,8), updated_at timestamp",
    ("pair_id", "reference_month"),
    month_partition("reference_month"),
)
LAYERS = (BRONZE, SILVER, GOLD)

BATCHED_BRONZE = TableSpec(
    "bronze_batches",
    f"{SCHEMAS['raw_observations']}, batch int",
    RECORD_KEY,
    RAW_MONTH_PARTITION,
)
TYPED_RECORDS = TableSpec(
    "typed_records",
    "series_name string, reference_date date, value_pct decimal(18,8), source_file string, "
    "ingested_at timestamp",
)
QUARANTINE = TableSpec(
    "quarantine",
    f"{SCHEMAS['raw_observations']}, date_fault string, value_fault string",
)
COMPACTED_RECORDS = TableSpec("bronze_compacted", SCHEMAS["raw_observations"])
ARCHIVED_RECORDS = TableSpec("bronze_archive", SCHEMAS["raw_observations"])
