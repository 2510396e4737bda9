"""Task size tuning for rate tables.

Spark sizes tasks by compressed bytes. A rate takes about 4 bytes in Parquet and 150 in a sort, so
the default 128 MB split assigns 30 million rows to one task, causing spills at every step.
"""

from pyspark.sql import DataFrame

from ratehouse.operators.skew import estimate_size_bytes

# Tables up to this size fit in task memory regardless of partitioning.
SMALL_TABLE_BYTES = 8 << 20
SPLIT_BYTES = 3 << 20
MAX_BYTES_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": 64 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    # A row may hold a whole file, and a Python worker keeps several copies of its batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": 3 << 20,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def tune_task_sizes(table: DataFrame) -> None:
    """Configure the session to split a large table into tasks of about a million rows each.

    The settings stay in the session because evaluation is lazy. Existing settings that already
    produce smaller tasks are preserved.
    """
    if (size_bytes := estimate_size_bytes(table)) <= SMALL_TABLE_BYTES:
        return
    spark = table.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for conf_key, max_bytes in MAX_BYTES_SETTINGS.items():
        if parse_bytes(spark.conf.get(conf_key)) > max_bytes:
            spark.conf.set(conf_key, max_bytes)
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if size_bytes // SPLIT_BYTES > int(num_partitions):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, size_bytes // SPLIT_BYTES)
