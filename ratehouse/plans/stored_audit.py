"""Final workflow task: audit row counts and duplicate keys per layer and series or pair.

The audit is read-only and does not depend on the run that loaded the tables.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators import quality
from ratehouse.operators.audit import HASHED_KEY_RULES, count_hashed_keys
from ratehouse.plans.config import Config
from ratehouse.plans.tables import LAYERS
from ratehouse.scratch import checkpoint
from ratehouse.sources.warehouse import StoredTable, TableSpec

log = logging.getLogger(__name__)

MAX_DATASETS_LOGGED = 50
_DATASET_KEY = ("layer", "dataset")
_COUNT_COLUMNS = ("row_count", "duplicate_key_count")


@dataclass(frozen=True)
class AuditReport:
    """``row_count`` and ``duplicate_key_count`` for each layer and each series or pair in it.

    A dataset's ``status`` is the first match among ``missing_table`` (its counts are null),
    ``empty``, ``duplicate_keys`` and ``ok``.
    """

    totals: dict[str, Row]
    datasets: DataFrame
    missing_tables: list[str]

    def enforce(self, *, strict: bool = False) -> None:
        """Raise a single ``DataQualityError`` containing the full report if any check failed.

        Missing tables and duplicate keys always fail; empty datasets fail only if ``strict``.
        """
        failure_statuses = ["duplicate_keys", *(["empty"] if strict else [])]
        failures_df = self.datasets.filter(
            F.col("status").isin(failure_statuses)
        ).select(
            F.concat_ws(" ", *_DATASET_KEY).alias("dataset"),
            F.col("status").alias("rule"),
        )
        missing_df = _names_to_df(failures_df.sparkSession, self.missing_tables)
        failures_df = failures_df.union(
            missing_df.withColumn("rule", F.lit("missing_table"))
        )
        quality.enforce(failures_df.withColumn("columns", F.lit(None)), self.datasets)


def audit_layers(
    spark: SparkSession,
    config: Config,
    layers: Sequence[TableSpec] = LAYERS,
    pairs: DataFrame | None = None,
) -> AuditReport:
    """Build and log the full report with :func:`report_layers`, then raise if any check failed."""
    audit = report_layers(spark, config, layers, pairs)
    audit.enforce(strict=config.strict)
    return audit


def report_layers(
    spark: SparkSession,
    config: Config,
    layers: Sequence[TableSpec] = LAYERS,
    pairs: DataFrame | None = None,
    series: DataFrame | None = None,
) -> AuditReport:
    """Count and log the rows and duplicate keys of every stored or expected dataset.

    The expected datasets are ``config.series``, each ``series_name`` in ``series``, and each pair
    in ``pairs`` along with both of its series.
    """
    warehouse = config.warehouse(spark, create=False)
    tables = [StoredTable(warehouse, spec) for spec in layers]
    missing_tables = {
        table.spec.name: table.name for table in tables if not table.exists()
    }
    expected_df = _get_expected_datasets(
        _names_to_df(spark, config.series), layers, pairs, series
    )

    def build_report(key_counts_df: DataFrame) -> AuditReport:
        is_missing = F.col("layer").isin(list(missing_tables))
        datasets_df = checkpoint(
            quality.summarize_key_counts(
                key_counts_df, HASHED_KEY_RULES, _DATASET_KEY, expected=expected_df
            ).select(
                *_DATASET_KEY,
                *(
                    F.when(~is_missing, F.col(name)).alias(name)
                    for name in _COUNT_COLUMNS
                ),
                F.when(is_missing, "missing_table")
                .otherwise(F.col("verdict"))
                .alias("status"),
            )
        )
        return AuditReport(
            _compute_layer_totals(datasets_df, layers),
            datasets_df,
            list(missing_tables.values()),
        )

    # Check key hashes first because it is cheaper: if the hashes are unique, so are the keys.
    hash_count_dfs = (
        count_hashed_keys(_with_dataset_labels(t), t.spec.key, _DATASET_KEY)
        for t in tables
    )
    audit = build_report(reduce(DataFrame.union, hash_count_dfs))
    if any(total.duplicate_key_count for total in audit.totals.values()):
        audit = build_report(reduce(DataFrame.union, map(_exact_key_counts, tables)))
    _log_audit(audit)
    return audit


def _names_to_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    names_array = F.lit(list(names)).cast("array<string>")
    return spark.range(0, 1, 1, 1).select(F.explode(names_array).alias("dataset"))


def _get_expected_datasets(
    series_names_df: DataFrame,
    layers: Sequence[TableSpec],
    pairs: DataFrame | None,
    series: DataFrame | None,
) -> DataFrame:
    """Return the ``layer`` and ``dataset`` of every expected dataset, without deduplicating."""
    pair_ids_df = series_names_df.limit(0)
    if series is not None:
        series_names_df = series_names_df.union(series.select("series_name"))
    if pairs is not None:
        series_names_df = series_names_df.union(
            pairs.selectExpr("explode(array(interest_series, inflation_series))")
        )
        pair_ids_df = pairs.selectExpr("string(pair_id) AS dataset")
    datasets_by_key = {"series_name": series_names_df, "pair_id": pair_ids_df}
    layer_dfs = (
        datasets_by_key[spec.key[0]].withColumn("layer", F.lit(spec.name))
        for spec in layers
    )
    return reduce(DataFrame.union, layer_dfs)


def _with_dataset_labels(table: StoredTable) -> DataFrame:
    """Read the table and add ``layer`` and ``dataset`` (the first key column) to each row."""
    dataset = F.col(table.spec.key[0]).cast("string")
    return table.read().withColumns(
        {"layer": F.lit(table.spec.name), "dataset": dataset}
    )


def _exact_key_counts(table: StoredTable) -> DataFrame:
    counts_df = quality.count_keys(
        _with_dataset_labels(table),
        quality.QualityRules(key=table.spec.key),
        _DATASET_KEY,
    )
    return counts_df.select(*_DATASET_KEY, "row_count")


def _compute_layer_totals(
    datasets_df: DataFrame, layers: Sequence[TableSpec]
) -> dict[str, Row]:
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    totals = datasets_df.filter("row_count > 0").groupBy("layer").agg(*sums).collect()
    default_totals = [
        Row(layer=spec.name, row_count=0, duplicate_key_count=0) for spec in layers
    ]
    return {total.layer: total for total in default_totals + totals}


def _log_audit(audit: AuditReport) -> None:
    if audit.missing_tables:
        log.warning("Nothing was ever loaded into %s", ", ".join(audit.missing_tables))
    if log.isEnabledFor(logging.INFO):
        for total in audit.totals.values():
            log.info("%s holds %d rows and %d duplicate keys", *total)
        failures_first_df = audit.datasets.orderBy(
            F.col("status") == "ok", *_DATASET_KEY
        )
        for dataset in failures_first_df.take(MAX_DATASETS_LOGGED):
            log.info("%s %s holds %s rows and %s duplicate keys: %s", *dataset)
