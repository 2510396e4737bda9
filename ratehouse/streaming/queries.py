"""Dry runs of the streaming jobs over a folder of datasets.

Each query takes ``(spark, data_dir)``, replays a dataset through the production job into empty
tables in the shared scratch space, and returns the final table contents. The result is independent
of row order, batch boundaries and restarts.
"""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ratehouse.plans.config import trial
from ratehouse.sources.datasets import read_dataset, read_datasets
from ratehouse.streaming.layers import BronzeFiles, GoldRefresh, SilverUpsert
from ratehouse.streaming.monitors import QualityWindows, RevisionAlerts, SilentSeries
from ratehouse.streaming.runner import StreamJob, replay

Job = TypeVar("Job", bound=StreamJob)


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files into bronze as they are uploaded, counting each upload exactly once.

    Returns the manifest: one row per series and path, with upload and record counts.
    """
    return _run_replay_job(BronzeFiles, spark, data_dir).manifest.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the record stream into silver; late records never overwrite newer ones.

    Returns one row per series and date, with the latest valid record and the valid record count.
    """
    return _run_replay_job(SilverUpsert, spark, data_dir).silver.read()


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh monthly real rates from a stream of typed observations.

    Returns one row per pair and month that has a real rate, whether or not the pair is complete.
    """
    return _run_replay_job(GoldRefresh, spark, data_dir).gold.read().drop("updated_at")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for each market's feed.

    Returns one row per UTC ingestion date and market, with an alert if over 1% of its records are
    null or malformed.
    """
    return _run_replay_job(QualityWindows, spark, data_dir).days.read()


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observations revised by more than 10% from their first reported value.

    Returns one row per flagged series and date, with its first and latest values.
    """
    return _run_replay_job(RevisionAlerts, spark, data_dir).alerts.read()


def stream_silent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feeds that have stopped delivering records.

    Returns one row per gap of over 70 days in a series' deliveries; ``resumed_at`` is null for
    ongoing gaps.
    """
    return _run_replay_job(SilentSeries, spark, data_dir).silences.read()


def _run_replay_job(job_type: type[Job], spark: SparkSession, data_dir: str) -> Job:
    with trial(spark) as config:
        job = job_type(
            config.warehouse(spark), *read_datasets(spark, data_dir, *job_type.lookups)
        )
        replay(job, read_dataset(spark, data_dir, job.source))
    return job
