"""Run jobs as Structured Streaming queries."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratehouse.scratch import create_scratch_folder
from ratehouse.sources.datasets import SCHEMAS
from ratehouse.sources.filesystem import Location
from ratehouse.streaming.state import MicroBatch


class StreamJob(ABC):
    """Base class for jobs that update warehouse tables from a stream.

    Attributes:
        source: The name of the input dataset.
        lookups: The names of the static datasets passed to the constructor after the warehouse.
    """

    source: str
    lookups: tuple[str, ...] = ()

    @abstractmethod
    def apply(self, df: DataFrame, batch: MicroBatch) -> None:
        """Apply one micro-batch to the tables. Retrying the last batch is idempotent."""


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    dataset: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the dataset's schema."""
    reader = spark.readStream.schema(SCHEMAS[dataset]).option(
        "recursiveFileLookup", True
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def start(
    job: StreamJob,
    stream_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the job as a streaming query.

    With a ``trigger_interval`` such as ``1 minute``, the query keeps running; otherwise it processes
    the available data and stops. Restarting with the same ``checkpoint_dir`` resumes where the last
    run ended. A new directory starts a new stream, which reprocesses every file.
    """
    checkpoint_path = str(Location(stream_df.sparkSession, checkpoint_dir))
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(
        lambda df, batch_id: job.apply(df, MicroBatch(checkpoint_path, batch_id))
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()


def replay(job: StreamJob, df: DataFrame, num_batches: int = 3) -> None:
    """Replay a DataFrame through a job in batches, restarting the query between them.

    Rows are assigned to batches by hash rather than event time, so batches include late data.
    """
    spark = df.sparkSession
    scratch_dir = Location(spark, create_scratch_folder(spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    hash_bucket = F.pmod(F.xxhash64(*df.columns), num_batches)

    input_dir.make_folder()
    stream_df = read_parquet_stream(spark, str(input_dir), job.source)
    for batch_index in range(num_batches):
        # Write batches separately: a single partitioned write would make each task sort its input.
        if (batch_df := df.filter(hash_bucket == batch_index)).isEmpty():
            continue
        batch_df.write.parquet(str(staging_dir), compression="zstd")
        staging_dir.move_to(input_dir / str(batch_index))
        start(job, stream_df, f"{scratch_dir}/progress").awaitTermination()
