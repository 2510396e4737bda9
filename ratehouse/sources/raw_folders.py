"""Read and write folders of raw JSON series files.

A folder contains one ``<series_name>.json`` per series. An optional manifest maps files to their
series, original path and upload, so those values need not be valid file names.

Files are listed and read directly in tasks. Spark's file sources would list them in one process,
skip empty files and names starting with a dot or underscore, and fail on names containing a colon.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators.merge import last_per_key
from ratehouse.scratch import checkpoint
from ratehouse.sources.filesystem import Location
from ratehouse.sources.named_files import write_files_lazily

MANIFEST = "uploads.manifest"
BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 16 << 20
# Estimated cost of opening a file, measured in bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 64 << 10

_UPLOAD_SCHEMA = (
    "upload_id bigint, series_name string, source_file string, uploaded_at timestamp"
)
_MANIFEST_ENTRY_SCHEMA = (
    f"file_name string, {_UPLOAD_SCHEMA}, size bigint, landed_at timestamp"
)


def land_uploads(
    uploads_df: DataFrame, folder: str, *, keep_versions: bool = False
) -> None:
    """Write each upload to a JSON file in a raw folder, sharded by hash across 256 subfolders.

    A file overwrites any previous file for the same series and path, so the input must have one
    upload per path unless ``keep_versions`` is set, which writes each upload to a separate file.
    """
    key_cols = ["series_name", "source_file", *(["upload_id"] if keep_versions else [])]
    digest = F.sha2(F.to_json(F.struct(*key_cols)), 256)
    file_name = F.regexp_replace(digest, "^(..)(.*)", "landed/$1/$2.json")
    write_files_with_manifest(uploads_df.withColumn("file_name", file_name), folder)


def write_files_with_manifest(files_df: DataFrame, folder: str) -> None:
    """Write each ``payload`` to its ``file_name`` and append the other columns to the manifest."""
    size = F.octet_length("payload").cast("long")
    files_df = files_df.withColumns({"size": size, "landed_at": F.current_timestamp()})
    entries_df = write_files_lazily(files_df, folder, "file_name", "payload")
    entries_df.write.mode("append").parquet(f"{folder.rstrip('/')}/{MANIFEST}")


def read_raw_folders(
    spark: SparkSession, folders: Sequence[str], series: Sequence[str] = ()
) -> DataFrame:
    """Read each ``*.json`` in the folders or their manifests as a row in the ``raw_files`` schema.

    ``folders`` may be glob patterns; listing is not recursive. Passing ``series`` restricts the read
    to those series and makes their files required in every folder without a manifest. A missing
    file that is required or listed produces a row with a null payload.

    Only file metadata is shuffled. Files may be multiline; each is read whole and parsed later.
    """
    locations = _resolve_folder_globs(spark, folders)
    uris = [location.as_arrow_uri() for location in locations]
    entries_df = _list_file_entries(spark, locations, series)
    if series:
        entries_df = entries_df.filter(F.col("series_name").isin(*series))
    entries_df = checkpoint(entries_df)
    read_cost_bytes = (
        entries_df.agg(F.sum(F.col("size") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        read_cost_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    files_df = entries_df.repartition(num_partitions, "folder", "file_name").mapInArrow(
        partial(_read_files, uris), f"{_UPLOAD_SCHEMA}, content binary"
    )
    # Invalid UTF-8 content becomes a single replacement character, so it fails JSON validation.
    payload_expr = (
        r"nvl2(content, coalesce(try_validate_utf8(string(content)), '\ufffd'), NULL)"
    )
    return files_df.selectExpr("* EXCEPT (content)", f"{payload_expr} AS payload")


def _resolve_folder_globs(
    spark: SparkSession, patterns: Sequence[str]
) -> list[Location]:
    if not patterns:
        raise ValueError("Name at least one raw folder.")
    folders = {}
    for pattern in patterns:
        matches = Location(spark, pattern).matching_folders()
        if not matches:
            raise FileNotFoundError(f"No raw folder at {pattern}")
        folders |= {str(match): match for match in matches}
    return list(folders.values())


def _list_file_entries(
    spark: SparkSession, locations: Sequence[Location], series: Sequence[str]
) -> DataFrame:
    """List files by ``folder`` index and name. ``size`` is null for files known to be missing."""
    manifests = {
        i: loc / MANIFEST
        for i, loc in enumerate(locations)
        if (loc / MANIFEST).exists()
    }
    required_series = [
        () if index in manifests else series for index in range(len(locations))
    ]
    paths = F.lit([str(location).removeprefix("file:") for location in locations])
    discovered_df = (
        spark.range(0, len(locations), 1, len(locations))
        .mapInArrow(
            partial(
                _list_files,
                [location.as_arrow_uri() for location in locations],
                required_series,
            ),
            "folder int, file_name string, size bigint, micros bigint",
        )
        .select(
            "folder",
            "file_name",
            F.expr("bigint(NULL) AS upload_id"),
            F.expr(
                "left(file_name, length(file_name) - length('.json')) AS series_name"
            ),
            F.concat_ws("/", paths[F.col("folder")], "file_name").alias("source_file"),
            F.timestamp_micros("micros").alias("uploaded_at"),
            "size",
            F.expr("timestamp(NULL) AS landed_at"),
        )
    )
    if not manifests:
        return discovered_df
    manifest_dfs = (
        spark.read.schema(_MANIFEST_ENTRY_SCHEMA)
        .parquet(manifest.as_pattern())
        .withColumn("folder", F.lit(index))
        for index, manifest in manifests.items()
    )
    entries_df = reduce(DataFrame.unionByName, manifest_dfs, discovered_df)
    return last_per_key(entries_df, ["folder", "file_name"], ["landed_at"])


def _list_files(
    uris: Sequence[str], due: Sequence[Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_types = {
        "folder": "int32",
        "file_name": "string",
        "size": "int64",
        "micros": "int64",
    }
    for folder_index in (
        index for batch in batches for index in batch["id"].to_pylist()
    ):
        filesystem, root = fs.FileSystem.from_uri(uris[folder_index])
        files = {f"{name}.json": {} for name in due[folder_index]}
        for file in filesystem.get_file_info(fs.FileSelector(root)):
            if file.is_file and file.base_name.endswith(".json"):
                files[file.base_name] = {
                    "size": file.size,
                    "micros": file.mtime_ns // 1000,
                }
        rows = [
            {"folder": folder_index, "file_name": name, **metadata}
            for name, metadata in files.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(column_types))


def _read_files(
    uris: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    roots = [fs.FileSystem.from_uri(uri) for uri in uris]

    def read_content(folder: int, file_name: str, size: int | None) -> bytes | None:
        if size is None:
            return None
        filesystem, root = roots[folder]
        try:
            with filesystem.open_input_file(f"{root}/{file_name}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    for batch in batches:
        uploads = batch.select(
            ["upload_id", "series_name", "source_file", "uploaded_at"]
        )
        contents, buffered_bytes = [], 0
        for rows_read, entry in enumerate(
            batch.select(["folder", "file_name", "size"]).to_pylist(), 1
        ):
            contents.append(read_content(**entry))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BYTES_PER_BATCH or rows_read == len(batch):
                output_batch = uploads[rows_read - len(contents) : rows_read]
                yield output_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
