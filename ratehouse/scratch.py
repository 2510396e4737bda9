"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from ratehouse.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root configured by ``spark.checkpoint.dir``.

    If the session has no checkpoint directory, create one under the warehouse directory, which is
    also shared with executors. This fallback is deleted when the application exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured_dir or _default_scratch_root(spark))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique scratch folder that is deleted when the application exits."""
    folder = _unique_path(spark, get_scratch_root(spark), label)
    folder.make_temporary_folder()
    return str(folder)


def temporary_folder(
    spark: SparkSession, label: str
) -> AbstractContextManager[Location]:
    """Return a context manager that creates a unique scratch folder and deletes it on exit."""
    return _unique_path(spark, get_scratch_root(spark), label).for_a_while()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to compute it once and truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that later joins get accurate size statistics."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _unique_path(spark: SparkSession, parent: str, label: str) -> Location:
    return Location(spark, parent) / f"ratehouse-{label}-{uuid.uuid4().hex}"


def _default_scratch_root(spark: SparkSession) -> str:
    folder = _unique_path(spark, spark.conf.get("spark.sql.warehouse.dir"), "scratch")
    folder.make_temporary_folder()
    return str(folder)
