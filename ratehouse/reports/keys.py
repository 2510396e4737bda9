"""Reports on duplicate business keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import month_start, to_utc_date
from ratehouse.operators.audit import (
    audit_table,
    combine_audits,
    filter_duplicate_candidates,
)
from ratehouse.operators.day_blocks import (
    TILE,
    repartition_by_tile,
    get_grouping_columns,
)
from ratehouse.plans.tables import OBSERVATION_KEY, RECORD_KEY
from ratehouse.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def audit_by_series(
    records: DataFrame, silver: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Count rows and duplicate keys in bronze and silver, treating each series as its own table."""
    group_columns = ["series_name"]
    audits = [
        audit_table(
            records,
            RECORD_KEY,
            F.expr("concat('bronze_', series_name, '_raw')"),
            group_columns,
        ),
        audit_table(
            silver,
            OBSERVATION_KEY,
            F.expr("concat('silver_', series_name)"),
            group_columns,
        ),
    ]
    return combine_audits(audits, strict=strict)


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find duplicate bronze keys and classify the ``cause`` of each.

    The cause is ``conflict`` for different values in one delivery, ``replaced`` for a value that
    changed between deliveries, ``redelivered`` for the same value delivered again, and
    ``repeated`` otherwise.
    """
    candidates = repartition_by_tile(
        materialize(filter_duplicate_candidates(records, RECORD_KEY)), RECORD_KEY
    )
    group_columns = get_grouping_columns(candidates, RECORD_KEY)
    # Count first occurrences to avoid the row expansion that two distinct counts would cause.
    first_occurrence_flags = {
        f"new_{column}": F.row_number().over(
            Window.partitionBy(*group_columns, column).orderBy(order_by)
        )
        == 1
        for column, order_by in (("valor", "ingested_at"), ("ingested_at", "valor"))
    }
    return (
        candidates.groupBy(*group_columns, "ingested_at", "valor")
        .agg(F.expr("count(*) AS copies"))
        .withColumns(first_occurrence_flags)
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count_if(new_ingested_at) AS delivery_count"),
            F.expr("count_if(new_valor) AS value_count"),
            F.expr("min(ingested_at) AS first_ingested_at"),
            F.expr("max(ingested_at) AS last_ingested_at"),
            F.expr("count(*) AS variants"),
        )
        .drop(TILE)
        .selectExpr(
            "* EXCEPT (variants)",
            """CASE WHEN variants > delivery_count THEN 'conflict'
                    WHEN value_count > 1 THEN 'replaced'
                    WHEN delivery_count > 1 THEN 'redelivered'
                    ELSE 'repeated' END AS cause""",
        )
    )


def estimate_distinct_keys(records: DataFrame) -> DataFrame:
    """Count rows and estimate monthly and cumulative distinct keys for each ingestion month.

    Only fixed-size HyperLogLog sketches are shuffled, and the running union merges one per month.
    """

    def build_sketch(*key_columns: str) -> Column:
        # xxhash64 skips nulls, so add a flag to distinguish keys with a null date.
        return F.hll_sketch_agg(F.xxhash64(*key_columns, F.isnull("data")), SKETCH_BITS)

    monthly_sketches = records.groupBy(
        month_start(to_utc_date("ingested_at")).alias("ingest_month")
    ).agg(
        F.expr("count(*) AS row_count"),
        build_sketch(*RECORD_KEY).alias("bronze"),
        build_sketch("series_name", "data").alias("observations"),
    )
    cumulative_sketch = F.hll_union_agg("observations").over(
        Window.orderBy("ingest_month")
    )
    return monthly_sketches.select(
        "ingest_month",
        "row_count",
        F.hll_sketch_estimate("bronze").alias("bronze_keys"),
        F.hll_sketch_estimate("observations").alias("observation_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("observation_keys_to_date"),
    )
