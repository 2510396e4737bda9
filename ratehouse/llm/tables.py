"""Corpus tables, each stored as a Parquet file or directory under a common data directory.

documents   ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
labels      ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents.
benchmark   ``item_id`` and ``text`` of the evaluation items to exclude from training data.
pages       ``page_id``, ``url`` and the raw ``html``.
embeddings  ``vec_id`` and ``embedding``, a numeric array.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
