"""Queries that run each corpus operator on a full table. Large outputs are reported as digests."""

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm import arrays
from ratehouse.llm.chunk_bpe import fit_codec, sanitize_utf8
from ratehouse.llm.decontamination import measure_contamination
from ratehouse.llm.frames import map_texts
from ratehouse.llm.fuzzy_passages import build_passage_report
from ratehouse.llm.html_extraction import extract_main_text
from ratehouse.llm.kneser_ney import train_language_model
from ratehouse.llm.near_duplicates import find_near_duplicates
from ratehouse.llm.nearest_neighbours import build_graph, search
from ratehouse.llm.sketches import SimilarityConfig
from ratehouse.llm.suffix_dedup import remove_duplicate_substrings
from ratehouse.llm.tables import read_table
from ratehouse.llm.token_files import read_token_files, write_token_files
from ratehouse.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from ratehouse.scratch import create_scratch_folder


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80 percent of their four-word shingles, and keep one per group."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs_df, SimilarityConfig(shingle_words=4, percent=80)
    ).drop("key")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding with an id divisible by 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return search(
        build_graph(embeddings_df), embeddings_df.filter("vec_id % 50 = 0"), k=5
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to binary files, and read back each document's offset and checksum."""

    def compute_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        checksums = pa.array(
            map(zlib.crc32, _serialize_token_ids(batch["token_ids"])), pa.int64()
        )
        return batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    folder = create_scratch_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder, end_id=0)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, folder, compute_checksums, schema)


def fuzzy_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that fuzzily match an earlier document."""
    return build_passage_report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("passages").cast("long").alias("n_passages"),
        "n_removed",
        "passages",
        "text",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning the SHA-256 of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    codec = fit_codec(docs_df)

    def compute_round_trip_digests(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode_texts(texts)
        decoded = codec.decode_lists(token_ids).cast(pa.binary()).to_pylist()
        return arrays.build_struct_array(
            n_tokens=token_ids.value_lengths().cast(pa.int64()),
            ids_sha256=[
                hashlib.sha256(data).hexdigest()
                for data in _serialize_token_ids(token_ids)
            ],
            decoded_sha256=[hashlib.sha256(data).hexdigest() for data in decoded],
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = map_texts(
        sanitize_utf8(docs_df["text"]), compute_round_trip_digests, schema
    )
    return docs_df.select("doc_id", digests.alias("digests")).select(
        "doc_id", "digests.*"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and summarize each document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-gram benchmark matches, and report the matched items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels for a fifth of the ids are held out for evaluation."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(0, of=5)
    model = train_toxicity_model(docs_df, labels_df.filter(~is_held_out))
    return docs_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(docs_df["text"]).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model. A seventh of the ids is held out of training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    model = train_language_model(
        docs_df.filter(~is_held_out), create_scratch_folder(spark, "model")
    )
    return docs_df.select(
        "doc_id", model.score(docs_df["text"]).alias("scores")
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "scores.n_tokens",
        "scores.n_known",
        F.lit(model.training_tokens).cast("long").alias("train_tokens"),
        F.col("scores.unigram_score").alias("base_score"),
        "scores.score",
        "scores.perplexity",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as text, modulo ``of``, is ``fold``. False for nulls."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _serialize_token_ids(token_id_lists: pa.Array) -> list[bytes]:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    token_ids, offsets = arrays.flatten_lists(token_id_lists)
    return arrays.build_binary_array(
        token_ids.to_numpy().astype("<u4"), 4 * offsets
    ).to_pylist()
