"""Silver layer: one typed value per series and date, maintained by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators import quality
from ratehouse.operators.day_blocks import repartition_by_tile
from ratehouse.operators.merge import last_per_key, get_matched_rows
from ratehouse.operators.skew import salted_join
from ratehouse.plans.config import Config
from ratehouse.plans.loads import (
    LayerLoad,
    get_load_timestamp,
    read_past_rejections,
    record_rejections,
)
from ratehouse.plans.records import (
    ARRIVAL_ORDER,
    get_invalid_records,
    get_valid_records,
    with_typed_columns,
)
from ratehouse.plans.tables import (
    BRONZE,
    OBSERVATION_KEY,
    QUARANTINE,
    SILVER,
    TYPED_RECORDS,
)
from ratehouse.plans.uploads import FILE_KEY, UPLOAD_ORDER
from ratehouse.scratch import materialize
from ratehouse.sources.warehouse import StoredTable, Warehouse

SILVER_RULES = quality.QualityRules(
    required=("reference_date", "value_pct"), key=OBSERVATION_KEY
)


def load_silver(
    spark: SparkSession,
    config: Config,
    bronze: DataFrame | None = None,
    expected: DataFrame | None = None,
) -> LayerLoad:
    """Parse the stored bronze table, or ``bronze``, and upsert the series that pass validation.

    A series is rejected entirely, and keeps its existing rows, if a record fails to parse or a date
    is duplicated. A series listed in ``expected`` or the config is also rejected if it has no
    records. With ``config.latest_wins``, checks run per file and each date is taken from the latest
    valid file.

    With ``config.since``, only new records and older ones with the same dates are parsed and
    validated. Bronze is insert-only, so datasets previously rejected for bad data stay rejected.
    """
    return stage_silver(spark, config, bronze, expected).publish()


def stage_silver(
    spark: SparkSession,
    config: Config,
    bronze: DataFrame | None = None,
    expected: DataFrame | None = None,
) -> LayerLoad:
    """Stage the changes of :func:`load_silver` without publishing them."""
    warehouse = config.warehouse(spark)
    bronze_table = warehouse.table(BRONZE) if bronze is None else None
    records_df = bronze = bronze_table.read() if bronze_table else bronze
    is_new = F.col("ingested_at") >= config.since if config.since else F.lit(True)
    if config.since:
        new_df = bronze.filter(is_new)
        affected_months_df = (
            bronze_table.read(bronze_table.partitions_of(new_df))
            if bronze_table
            else bronze
        )
        # A valid date has only one string form, so older records can be matched on the raw string.
        keys_df = new_df.select("series_name", "data").dropna()
        overlapping_df = get_matched_rows(
            affected_months_df.filter(~is_new),
            keys_df,
            keys_df.columns,
            keys_df.count(),
        )
        records_df = new_df.unionByName(overlapping_df)
    if config.series:
        records_df = records_df.filter(F.col("series_name").isin(*config.series))
        expected = spark.createDataFrame(
            [(name,) for name in config.series], "series_name string"
        )
    if expected is not None and (config.since or config.latest_wins):
        expected = expected.subtract(bronze.select("series_name").distinct())

    lineage_columns = ["source_file", *(["ingested_at"] if config.since else [])]
    order_columns = UPLOAD_ORDER if config.latest_wins else ()
    typed_df = materialize(
        with_typed_columns(records_df).select(
            *OBSERVATION_KEY, "value_pct", *lineage_columns, *order_columns
        )
    )
    dataset_key = FILE_KEY if config.latest_wins else ("series_name",)
    dataset_label = F.concat_ws(" ", *dataset_key)
    report_df = quality.check_quality(
        typed_df, SILVER_RULES, dataset_key, expected=expected
    )
    if config.since:
        report_df = _with_previous_verdicts(
            warehouse, report_df.withColumn("dataset", dataset_label)
        )
    failures_df = quality.get_failures(report_df, SILVER_RULES, dataset_label)
    rejections_df = record_rejections(
        warehouse, SILVER.name, failures_df, config.strict
    )

    accepted_df = salted_join(
        typed_df, rejections_df.select(*dataset_key), dataset_key, "left_anti"
    )
    if config.latest_wins:
        accepted_df = repartition_by_tile(accepted_df, OBSERVATION_KEY)
        accepted_df = last_per_key(
            accepted_df, OBSERVATION_KEY, [*UPLOAD_ORDER, "source_file"]
        )
    load_timestamp = get_load_timestamp()
    updates_df = accepted_df.filter(is_new).withColumn(
        "updated_at", F.lit(load_timestamp)
    )
    load = LayerLoad(
        warehouse.table(SILVER).stage_upsert(updates_df), rejections_df, load_timestamp
    )
    if config.since and not bronze.isEmpty():
        return load
    return load.expecting_rows(warehouse, config.strict)


def quarantine_records(warehouse: Warehouse, records_df: DataFrame) -> StoredTable:
    """Overwrite the quarantine table with the unparseable records and their error reasons."""
    quarantine_table = warehouse.table(QUARANTINE)
    quarantine_table.stage_replace(get_invalid_records(records_df)).publish()
    return quarantine_table


def split_by_validity(
    warehouse: Warehouse, records_df: DataFrame
) -> tuple[StoredTable, StoredTable]:
    """Write valid records to the typed records table and all others to the quarantine table."""
    typed_table = warehouse.table(TYPED_RECORDS)
    typed_table.stage_replace(get_valid_records(records_df)).publish()
    return typed_table, quarantine_records(warehouse, records_df)


def upsert_latest(warehouse: Warehouse, records_df: DataFrame) -> StoredTable:
    """Upsert the latest valid record per series and date into silver; quarantine invalid ones."""
    quarantine_records(warehouse, records_df)
    silver_table = warehouse.table(SILVER)
    valid_df = repartition_by_tile(get_valid_records(records_df), OBSERVATION_KEY)
    latest_df = last_per_key(valid_df, OBSERVATION_KEY, ARRIVAL_ORDER)
    silver_table.stage_upsert(
        latest_df.withColumnRenamed("ingested_at", "updated_at")
    ).publish()
    return silver_table


def _with_previous_verdicts(warehouse: Warehouse, report_df: DataFrame) -> DataFrame:
    past_rejections_df = read_past_rejections(warehouse, SILVER.name)
    if past_rejections_df is None:
        return report_df
    unresolved_df = (
        past_rejections_df.filter("rule != 'empty'")
        .groupBy("dataset")
        .agg(F.max("rule").alias("standing"))
    )
    verdict = F.expr("if(verdict = 'ok', coalesce(standing, verdict), verdict)")
    return (
        report_df.join(unresolved_df, "dataset", "left")
        .withColumn("verdict", verdict)
        .drop("standing")
    )
