"""End-to-end workflow: bronze, silver, gold and the audit, each reading its upstream table.

Tasks are idempotent and share state only through stored tables. To recover from an interrupted run,
rerun the workflow. To backfill, run it over other raw folders.
"""

import logging
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators.quality import DataQualityError
from ratehouse.plans.bronze import load_bronze
from ratehouse.plans.config import Config
from ratehouse.plans.gold import load_gold
from ratehouse.plans.loads import LayerLoad
from ratehouse.plans.silver import load_silver
from ratehouse.plans.stored_audit import AuditReport, audit_layers
from ratehouse.plans.tables import BRONZE, GOLD, SILVER
from ratehouse.sources.warehouse import Snapshot, StoredTable

log = logging.getLogger(__name__)

AUDIT_TASK = "audit"


@dataclass
class WorkflowRun:
    """Result of a workflow run. ``loads`` is keyed by table name and ``statuses`` by task."""

    statuses: dict[str, str]
    loads: dict[str, LayerLoad] = field(default_factory=dict)
    audit: AuditReport | None = None
    failure: Exception | None = None
    stored: dict[str, tuple[StoredTable, Snapshot]] = field(default_factory=dict)

    def read(self, layer: str) -> DataFrame:
        """Read a layer from the snapshot taken at the end of the run."""
        table, snapshot = self.stored[layer]
        return table.read_folders(snapshot.folders)

    @property
    def tasks(self) -> DataFrame:
        """One row per ``task`` with its ``status``; loads add ``offered_rows`` and ``stored_rows``."""
        stored_rows = {layer: self.read(layer) for layer in self.stored}
        single_row = stored_rows[BRONZE.name].sparkSession.range(0, 1, 1, 1)
        count_dfs = []
        for task, status in self.statuses.items():
            labels = F.lit(task).alias("task"), F.lit(status).alias("status")
            default_offered = 0 if task in self.stored and status != "skipped" else None
            count_sources = [
                (single_row, default_offered, 0 if task in self.stored else None)
            ]
            if task in self.stored:
                count_sources.append((stored_rows[task], None, 1))
            if load := self.loads.get(task):
                count_sources.append(
                    (load.table.read_folders(load.change.offered), 1, None)
                )
            count_dfs += [
                df.select(
                    *labels,
                    F.lit(offered).alias("offered"),
                    F.lit(stored).alias("stored"),
                )
                for df, offered, stored in count_sources
            ]
        sum_exprs = (
            F.sum(name).alias(f"{name}_rows") for name in ("offered", "stored")
        )
        return (
            reduce(DataFrame.union, count_dfs).groupBy("task", "status").agg(*sum_exprs)
        )


def run_workflow(
    spark: SparkSession, config: Config, pairs: DataFrame | None = None
) -> WorkflowRun:
    """Load the raw folders through all layers. Gold is left unchanged if ``pairs`` is omitted.

    If a task fails, its error is raised and downstream tasks are skipped. A load with no incoming
    rows fails unless ``config.allow_empty`` is set.
    """
    run = try_run_workflow(spark, config, pairs)
    if run.failure:
        raise run.failure
    return run


def try_run_workflow(
    spark: SparkSession, config: Config, pairs: DataFrame | None = None
) -> WorkflowRun:
    """Like :func:`run_workflow`, but capture data quality and missing-file errors in ``failure``."""
    loaders = {BRONZE: load_bronze, SILVER: load_silver}
    if pairs is not None:
        loaders[GOLD] = partial(load_gold, pairs=pairs)
    run = WorkflowRun(
        dict.fromkeys([*(spec.name for spec in loaders), AUDIT_TASK], "skipped")
    )
    try:
        for spec, loader in loaders.items():
            run.statuses[spec.name] = "failed"
            run.loads[spec.name] = load = loader(spark, config)
            if load.emptiness and not config.allow_empty:
                raise load.emptiness
            run.statuses[spec.name] = "succeeded"
        run.statuses[AUDIT_TASK] = "failed"
        run.audit = audit_layers(spark, config, list(loaders), pairs)
        run.statuses[AUDIT_TASK] = "succeeded"
    except (DataQualityError, FileNotFoundError) as error:
        run.failure = error

    warehouse = config.warehouse(spark, create=False)
    tables = (StoredTable(warehouse, spec) for spec in loaders)
    run.stored = {table.spec.name: (table, table.snapshot()) for table in tables}
    level = logging.ERROR if run.failure else logging.INFO
    if log.isEnabledFor(level):
        task_results = {row.task: row for row in run.tasks.collect()}
        for task in run.statuses:
            log.log(
                level, "Task %s %s; rows offered: %s, stored: %s", *task_results[task]
            )
    return run
