"""Streaming jobs that monitor raw records for data quality issues, revisions and delivery gaps."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratehouse.functions.dates import MICROS_PER_DAY, to_utc_date
from ratehouse.operators import merge
from ratehouse.operators.day_blocks import aggregate_by_key
from ratehouse.plans.catalog import with_catalog_label
from ratehouse.plans.records import (
    ARRIVAL_STRUCT,
    IS_VALID,
    get_valid_records,
    with_typed_columns,
)
from ratehouse.plans.tables import (
    MONTH_PARTITION,
    SERIES_PARTITION,
    OBSERVATION_KEY,
    month_partition,
)
from ratehouse.sources.warehouse import TableSpec, Warehouse
from ratehouse.streaming.runner import StreamJob
from ratehouse.streaming.state import MicroBatch, merge_batch

_RECORD_SCHEMA = (
    "struct<ingested_at:timestamp, source_file:string, value_pct:decimal(18,8)>"
)

DAILY_QUALITY = TableSpec(
    "daily_quality",
    "ingest_date date, market string, row_count bigint, null_rows bigint, malformed_rows bigint, "
    "backdated_rows bigint, alert boolean",
    ("ingest_date", "market"),
    month_partition("ingest_date"),
)
FIRST_AND_LATEST = TableSpec(
    "first_and_latest",
    f"series_name string, reference_date date, earliest {_RECORD_SCHEMA}, latest {_RECORD_SCHEMA}",
    OBSERVATION_KEY,
    MONTH_PARTITION,
)
REVISION_ALERTS = TableSpec(
    "revision_alerts",
    "series_name string, reference_date date, first_value_pct decimal(18,8), "
    "latest_value_pct decimal(18,8), first_ingested_at timestamp, latest_ingested_at timestamp",
    OBSERVATION_KEY,
    MONTH_PARTITION,
)
ACTIVE_SPELLS = TableSpec(
    "active_spells",
    "series_name string, first_seen timestamp, last_seen timestamp",
    ("series_name", "first_seen"),
    SERIES_PARTITION,
)
SILENCES = TableSpec(
    "silences",
    "series_name string, silent_from timestamp, resumed_at timestamp",
    ("series_name", "silent_from"),
    SERIES_PARTITION,
)
SILENCE_CLOCK = TableSpec("silence_clock", "newest_micros bigint")


class QualityWindows(StreamJob):
    """Counts invalid records per UTC day and market, alerting on rates above ``alert_percent``."""

    source = "raw_observations"
    lookups = ("series_catalog",)

    def __init__(
        self,
        warehouse: Warehouse,
        catalog: DataFrame,
        alert_percent: int = 1,
        backdated_days: int = 90,
    ) -> None:
        self.catalog = catalog
        self.alert_percent = alert_percent
        self.backdated_days = backdated_days
        self.days = warehouse.table(DAILY_QUALITY)

    def apply(self, df: DataFrame, batch: MicroBatch) -> None:
        is_null = "(data IS NULL OR valor IS NULL)"
        is_backdated = (
            f"datediff(ingest_date, reference_date) > {int(self.backdated_days)}"
        )
        # Pre-aggregate by series so that a high-volume series does not skew the catalog join.
        series_counts = (
            with_typed_columns(df)
            .withColumn("ingest_date", to_utc_date("ingested_at"))
            .groupBy("series_name", "ingest_date")
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr(f"count_if({is_null}) AS null_rows"),
                F.expr(f"count_if(NOT {IS_VALID} AND NOT {is_null}) AS malformed_rows"),
                F.expr(f"count_if({IS_VALID} AND {is_backdated}) AS backdated_rows"),
            )
        )
        merge_batch(
            self.days,
            batch,
            with_catalog_label(series_counts, self.catalog, "market"),
            self._combine,
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        count_cols = ("row_count", "null_rows", "malformed_rows", "backdated_rows")
        scaled_invalid_count = F.expr("100 * (null_rows + malformed_rows)")
        return (
            df.groupBy(*DAILY_QUALITY.key)
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .withColumn(
                "alert", scaled_invalid_count > F.col("row_count") * self.alert_percent
            )
        )


class RevisionAlerts(StreamJob):
    """Flags observations whose latest value differs from the first by over ``percent`` percent."""

    source = "raw_observations"

    def __init__(self, warehouse: Warehouse, percent: int = 10) -> None:
        self.percent = percent
        self.ends = warehouse.table(FIRST_AND_LATEST)
        self.alerts = warehouse.table(REVISION_ALERTS)

    def apply(self, df: DataFrame, batch: MicroBatch) -> None:
        # A single record is both earliest and latest; leave latest null to avoid shuffling it twice.
        valid_df = get_valid_records(df).selectExpr(
            *OBSERVATION_KEY,
            f"{ARRIVAL_STRUCT} AS earliest",
            f"cast(NULL AS {_RECORD_SCHEMA}) AS latest",
        )
        result = merge_batch(self.ends, batch, valid_df, self._combine)
        join_args = result.rows, OBSERVATION_KEY, result.size
        matched_df = merge.get_matched_rows(
            self.ends.read(result.partitions), *join_args
        ).selectExpr(
            *OBSERVATION_KEY,
            "earliest.value_pct AS first_value_pct",
            "latest.value_pct AS latest_value_pct",
            "earliest.ingested_at AS first_ingested_at",
            "latest.ingested_at AS latest_ingested_at",
        )
        scaled_diff = F.expr("100 * abs(latest_value_pct - first_value_pct)")
        new_alerts = matched_df.filter(
            scaled_diff > F.abs("first_value_pct") * self.percent
        )
        retained_alerts = merge.untouched(
            self.alerts.read(result.partitions), *join_args
        )
        self.alerts.stage_replace(
            retained_alerts.unionByName(new_alerts), result.partitions
        ).publish()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        latest = F.max(F.coalesce("latest", "earliest")).alias("latest")
        return aggregate_by_key(
            df, OBSERVATION_KEY, F.min("earliest").alias("earliest"), latest
        )


class SilentSeries(StreamJob):
    """Detects delivery gaps longer than ``days`` per series, using ``ingested_at`` as event time.

    The only state kept per series is its activity sessions, which are separated by the gaps. A late
    record can extend a session, start a new one or merge two.
    """

    source = "raw_observations"

    def __init__(self, warehouse: Warehouse, days: int = 70) -> None:
        self.longest_pause = days * MICROS_PER_DAY
        self.spells = warehouse.table(ACTIVE_SPELLS)
        self.silences = warehouse.table(SILENCES)
        self.clock = warehouse.table(SILENCE_CLOCK)

    def apply(self, df: DataFrame, batch: MicroBatch) -> None:
        # No reportable gap fits in a window of this length, so its min and max timestamps suffice.
        event_micros = F.unix_micros("ingested_at")
        window_start = event_micros - F.pmod(event_micros, self.longest_pause)
        sessions_df = (
            df.groupBy("series_name", window_start.alias("period"))
            .agg(
                F.min("ingested_at").alias("first_seen"),
                F.max("ingested_at").alias("last_seen"),
            )
            .drop("period")
        )
        result = merge_batch(
            self.spells, batch, sessions_df, self._combine, by=["series_name"]
        )
        if not result.size:
            return

        partitions = set(result.partitions)
        max_micros = result.rows.agg(F.max(F.unix_micros("last_seen"))).first()[0]
        for (prev_micros,) in self.clock.read().collect():
            max_micros = max(max_micros, prev_micros)
            # Other series matter only if they became overdue since the clock last advanced.
            deadline = F.unix_micros("last_seen") + self.longest_pause
            overdue_df = self.spells.read().filter(
                (prev_micros <= deadline) & (deadline < max_micros)
            )
            partitions.update(self.spells.partitions_of(overdue_df))
        gaps_df = self.spells.read(partitions).select(
            "series_name",
            F.col("last_seen").alias("silent_from"),
            F.lead("first_seen").over(self._in_order()).alias("resumed_at"),
        )
        exceeds_threshold = (
            max_micros - F.unix_micros("silent_from") > self.longest_pause
        )
        self.silences.stage_replace(
            gaps_df.filter(exceeds_threshold), partitions
        ).publish()
        # Advance the event-time clock last so that a retried batch finds the same series overdue.
        clock_df = df.sparkSession.range(max_micros, max_micros + 1, 1, 1).toDF(
            "newest_micros"
        )
        self.clock.stage_replace(clock_df).publish()

    def _combine(self, df: DataFrame) -> DataFrame:
        window = self._in_order()
        prev_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("first_seen") - F.unix_micros(prev_end)
        return (
            df.withColumn("opens", gap_micros > self.longest_pause)
            .withColumn("spell", F.count_if("opens").over(window))
            .groupBy("series_name", "spell")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .drop("spell")
        )

    @staticmethod
    def _in_order() -> WindowSpec:
        return Window.partitionBy("series_name").orderBy("first_seen")
