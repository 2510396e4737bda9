"""Write a corpus as one stream of token ids in compressed binary files, and read it back.

The output folder contains ``tokens/*.pfor`` and the Parquet table ``manifest``, which lists each
``file`` with its ``start`` offset in the stream, ``n_tokens`` and ``n_documents``. Only files in
the manifest are read, so orphaned files from failed tasks are ignored. The little-endian file
layout is:

- the token ids in :mod:`ratehouse.llm.pfor` blocks, the last block padded with its final id;
- the byte offset of each block, plus the end offset of the last, as 64-bit integers;
- one ``DOCUMENT_DTYPE`` record per document;
- one ``FOOTER_DTYPE`` record.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.llm import arrays, pfor
from ratehouse.llm.byte_bpe import broadcast_tokenizer
from ratehouse.llm.chunk_bpe import sanitize_utf8
from ratehouse.llm.frames import workspace, write_table
from ratehouse.llm.task_files import new_file, open_file
from ratehouse.operators.skew import get_task_count
from ratehouse.sources.filesystem import Location

MAGIC = b"PFORIDS1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
FOOTER_DTYPE = np.dtype([("n_blocks", "<i8"), ("n_documents", "<i8"), ("magic", "S8")])
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids array<int>"
TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    percentile: float = 90,
    tokens_per_file: int = 1 << 26,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    Null ids sort first, and ties are broken by text. A null or empty text is encoded as just
    ``end_id``. A file is closed once it reaches ``tokens_per_file``; documents never span files.
    Returns the manifest. Raises ``FileExistsError`` if the folder already has one.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{target} already holds token files.")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    write_partition = partial(
        _write_partition,
        tokenizer,
        target.as_arrow_uri(),
        end_id,
        percentile,
        tokens_per_file,
    )
    schema = "part int, number int, file string, n_tokens long, n_documents long"
    with workspace(spark) as materialize:
        files = materialize(
            docs.select(
                docs["doc_id"].cast("long"), sanitize_utf8(docs["text"]).alias("text")
            )
            .repartitionByRange("doc_id", F.substring("text", 1, 32))
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(write_partition, schema)
        )
        # The global window sees only one row per partition; the second sees one partition's files.
        partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        global_window = Window.partitionBy(F.lit(0)).orderBy("part")
        partitions = partitions.select(
            "part", (F.sum("size").over(global_window) - F.col("size")).alias("base")
        )
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("part").orderBy("number")
        )
        start = F.col("base") + running_total - F.col("n_tokens")
        manifest = files.join(partitions, "part").select(
            "file", start.alias("start"), "n_tokens", "n_documents"
        )
        return write_table(manifest, str(target / "manifest"))


def read_token_files(
    spark: SparkSession,
    folder: str,
    convert: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    schema: str = DOCUMENTS_SCHEMA,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``token_ids``.

    ``convert`` runs inside the read task and maps each batch to a batch matching ``schema``.
    """
    source = Location(spark, folder)
    uri = source.as_arrow_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{uri}/{entry['file']}") as file:
                yield from map(convert, TokenFile(file).batches(entry["start"]))

    manifest = spark.read.parquet((source / "manifest").as_pattern()).select(
        "file", "start"
    )
    return manifest.repartitionByRange(get_task_count(spark), "start").mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access reader for a single token file, suitable for a training data loader."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        end = file.size() - FOOTER_DTYPE.itemsize
        if end < 0 or (footer := self._read(end, 1, FOOTER_DTYPE)[0])["magic"] != MAGIC:
            raise ValueError("Not a whole token file.")
        end -= footer["n_documents"] * DOCUMENT_DTYPE.itemsize
        self.documents = self._read(end, footer["n_documents"], DOCUMENT_DTYPE)
        n_offsets = footer["n_blocks"] + 1
        self._block_starts = self._read(end - 8 * n_offsets, n_offsets, np.dtype("<i8"))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids in ``[start, stop)``, reading only the blocks needed."""
        first_block = start // pfor.BLOCK_SIZE
        bounds = self._block_starts[first_block : -(-stop // pfor.BLOCK_SIZE) + 1]
        data = self._read(bounds[0], bounds[-1] - bounds[0], np.dtype(np.uint8))
        token_offset = first_block * pfor.BLOCK_SIZE
        return pfor.unpack(data, bounds[:-1] - bounds[0])[
            start - token_offset : stop - token_offset
        ]

    def batches(self, file_start: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches, with ``start`` offset by ``file_start``."""
        offsets = arrays.lengths_to_offsets(self.documents["n_tokens"])
        for rows in arrays.iter_bounded_slices(
            self.documents["n_tokens"], TOKENS_PER_BATCH
        ):
            documents = self.documents[rows]
            bounds = offsets[rows.start : rows.stop + 1]
            ids = self.tokens(bounds[0], bounds[-1]).view(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": file_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": arrays.build_list_array(ids, bounds - bounds[0]),
                }
            )

    def _read(self, position: int, n_items: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(n_items * dtype.itemsize, position), dtype
        )


class _TokenFileWriter:
    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, np.int32)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []
        self.n_tokens = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["has_id"] = doc_ids.is_valid()
        documents["n_tokens"] = lengths
        self._documents.append(documents)
        self.n_tokens += len(ids)
        self.n_documents += len(documents)
        self._pack(np.append(self._waiting, ids))

    def finish(self) -> None:
        self._pack(
            np.pad(self._waiting, (0, -len(self._waiting) % pfor.BLOCK_SIZE), "edge")
        )
        sizes = np.concatenate(self._block_sizes)
        self._stream.write(arrays.lengths_to_offsets(sizes).astype("<i8").tobytes())
        self._stream.write(np.concatenate(self._documents).tobytes())
        self._stream.write(
            np.array((len(sizes), self.n_documents, MAGIC), FOOTER_DTYPE).tobytes()
        )

    def _pack(self, ids: np.ndarray) -> None:
        full_blocks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        data, offsets = pfor.pack(full_blocks, self._percentile)
        self._stream.write(data)
        self._block_sizes.append(np.diff(offsets))


def _write_partition(
    tokenizer: Broadcast,
    uri: str,
    end_id: int,
    percentile: float,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    batches = arrays.split_batches(batches, 4 * arrays.SLICE_BYTES)
    for file_idx, first_batch in zip(count(), batches):
        file_name = (
            f"tokens/{partition_id:06}-{file_idx:04}-{uuid.uuid4().hex[:8]}.pfor"
        )
        with new_file(f"{uri}/{file_name}") as stream:
            writer = _TokenFileWriter(stream, percentile)
            for batch in chain([first_batch], batches):
                ids, offsets = tokenizer.value.encode(batch["text"])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                writer.add(batch["doc_id"], terminated_ids, np.diff(offsets) + 1)
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "part": np.int32([partition_id]),
                "number": np.int32([file_idx]),
                "file": [file_name],
                "n_tokens": [writer.n_tokens],
                "n_documents": [writer.n_documents],
            }
        )
