"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), without pruning.

Text is split on whitespace, ASCII letters are lowercased, and an end token is appended to each
document. Spark counts the highest-order n-grams; lower orders use continuation counts, the number
of distinct words that precede each n-gram. A model is a folder of count tables that workers
memory-map, so scoring a corpus needs no shuffle. The tables store undiscounted counts, and
discounts are applied at lookup time.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm import arrays
from ratehouse.llm.frames import broadcast_object, map_texts, to_utf8_bytes, workspace
from ratehouse.llm.hash_arrays import downcast_unsigned
from ratehouse.llm.ngram_counts import (
    BLOCK_SCHEMA,
    CountTable,
    aggregate_and_write_shards,
    round_up_shard_count,
)
from ratehouse.llm.task_files import distribute_folder
from ratehouse.llm.words import TokenizedTexts, split_words
from ratehouse.sources.filesystem import Location

SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)
START, END, UNKNOWN = range(3)
TOKENS_PER_SHARD = 750_000
TEXT_BYTES_PER_WORD_SHARD = 32 << 20
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Per-table statistics: total count, distinct n-grams, and the number of n-grams with counts 1 to 4.
_SUMMARY_FIELDS = ("total", "size", "ones", "twos", "threes", "fours")


@dataclass(frozen=True)
class _ModelMetadata:
    """Model parameters and summary statistics, stored alongside the count tables."""

    model_id: str
    order: int
    waves: int
    documents: int
    word_shards: int
    gram_shards: int = 0
    summaries: dict[str, dict[str, int]] | None = None

    @property
    def tokens(self) -> int:
        return self.summaries["words"]["total"] + self.documents

    @property
    def distinct_tokens(self) -> int:
        return self.summaries["words"]["size"] + (self.documents > 0)

    def tables(self, uri: str) -> dict[str, CountTable]:
        """Return the word, n-gram and context count tables, keyed by name.

        A context table holds each context's total count and the number of distinct tokens that
        follow it with a count of 1, 2 and 3+.
        """
        make_table = partial(CountTable, uri, self.model_id)
        tables = [
            make_table("words", 1, 1, self.word_shards),
            make_table("grams1", 1, 1, self.word_shards),
            make_table("contexts1", 1, 4, self.word_shards),
        ]
        for n in range(2, self.order + 1):
            tables.append(
                make_table(f"grams{n}", n, 1, self.gram_shards, self.waves, -2)
            )
            tables.append(
                make_table(f"contexts{n}", n, 4, self.gram_shards, self.waves, -1)
            )
        return {table.name: table for table in tables[:-1]}

    def discounts(self, n: int) -> np.ndarray:
        """Return the discounts for order-``n`` counts of 0, 1, 2 and 3+."""
        count_of_counts = [
            self.summaries[f"grams{n}"][name] for name in _SUMMARY_FIELDS[2:]
        ]
        if all(count_of_counts):
            ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
            estimated = [
                c - (c + 1) * ratio * count_of_counts[c] / count_of_counts[c - 1]
                for c in (1, 2, 3)
            ]
            if min(estimated) > 0:
                return np.array([0, *estimated])
        return np.array([0, *DEFAULT_DISCOUNTS])


class LanguageModel:
    """A model loaded from the ``folder`` written by :func:`train_language_model`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        location = Location(spark, folder)
        self._facts = _ModelMetadata(
            **json.loads((location / "model.json").read_text())
        )
        tables = self._facts.tables(location.as_arrow_uri())
        for table in tables.values():
            distribute_folder(spark, str(location / table.folder))
        self._tables = broadcast_object(spark, tables)

    @property
    def training_tokens(self) -> int:
        return self._facts.tokens

    def score(self, text: Column) -> Column:
        """Score each text and return a ``SCORES_SCHEMA`` struct column.

        ``score`` is the log10 probability of the tokens, and ``unigram_score`` is the same under a
        unigram model with add-one smoothing. ``n_known`` counts the tokens seen in training;
        out-of-vocabulary tokens are all treated as a single unknown word. A null or empty text is
        scored as just the end token.
        """
        metadata, tables = self._facts, self._tables
        # Every slice accesses every table file, so use larger slices to amortize the cost.
        slice_bytes = 2 * arrays.SLICE_BYTES
        return map_texts(
            text,
            lambda t: _score_texts(metadata, tables.value, t),
            SCORES_SCHEMA,
            slice_bytes,
        )


def train_language_model(
    docs: DataFrame, folder: str, *, order: int = 3, waves: int = 4
) -> LanguageModel:
    """Train a model on all rows of ``docs``, including duplicates, and write it to ``folder``.

    N-grams are counted in ``waves`` passes over the texts to reduce peak shuffle storage. A model
    trained on no documents assigns probability 1 to every text. Raises ``FileExistsError`` if the
    folder already contains a model.
    """
    spark = docs.sparkSession
    location = Location(spark, folder)
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of 2 or more.")
    if (location / "model.json").exists():
        raise FileExistsError(f"{location} already holds a model.")
    uri = location.as_arrow_uri()
    texts = docs.select(to_utf8_bytes(docs["text"]).alias("text"))
    num_docs, total_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(length(text)), 0)"
    ).first()
    word_shards = round_up_shard_count(total_bytes // TEXT_BYTES_PER_WORD_SHARD + 1)
    metadata = _ModelMetadata(uuid.uuid4().hex, order, waves, num_docs, word_shards)

    with workspace(spark) as materialize:
        vocabulary = metadata.tables(uri)["words"]
        word_blocks = texts.mapInArrow(partial(_count_words, vocabulary), BLOCK_SCHEMA)
        summaries = _collect_summaries(
            materialize(
                aggregate_and_write_shards(
                    word_blocks, [vocabulary], partial(_derive_lower_order_blocks, {})
                )
            )
        )
        distribute_folder(spark, str(location / vocabulary.folder))
        metadata = replace(metadata, summaries=summaries)
        gram_shards = round_up_shard_count(
            metadata.tokens // (waves * TOKENS_PER_SHARD) + 1
        )
        metadata = replace(metadata, gram_shards=gram_shards)
        tables = metadata.tables(uri)
        derive_blocks = partial(_derive_lower_order_blocks, tables)

        def count_wave(wave: int) -> DataFrame:
            highest_order_table = tables[f"grams{order}"]
            blocks = texts.mapInArrow(
                partial(_count_ngrams, vocabulary, highest_order_table, wave),
                BLOCK_SCHEMA,
            )
            for n in range(order, 1, -1):
                blocks = aggregate_and_write_shards(
                    blocks,
                    [t for t in tables.values() if t.length == n],
                    derive_blocks,
                    wave,
                )
            return materialize(blocks)

        blocks = reduce(DataFrame.union, map(count_wave, range(waves)))
        summary_blocks = aggregate_and_write_shards(
            blocks, [tables["grams1"], tables["contexts1"]], derive_blocks
        )
        metadata = replace(
            metadata,
            summaries=summaries | _collect_summaries(materialize(summary_blocks)),
        )
    (location / "model.json").replace_text(json.dumps(asdict(metadata)))
    return LanguageModel(spark, folder)


def _factorize_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word hashes as unigrams, and each word's index into them."""
    unique_positions, word_indices = arrays.numbered(hashes := words.hashes())
    return hashes.take(unique_positions)[None], word_indices


def _count_words(
    table: CountTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 4 * arrays.SLICE_BYTES):
        hashes, word_indices = _factorize_words(split_words(batch["text"]))
        yield table.blocks(hashes, np.bincount(word_indices)[None])


def _build_token_stream(
    words: TokenizedTexts, word_indices: np.ndarray, order: int
) -> np.ndarray:
    """Concatenate the texts, each padded with start tokens and followed by an end token.

    Word indices are offset so that they do not collide with these special tokens.
    """
    lengths = np.diff(words.offsets)
    text_starts = arrays.lengths_to_offsets(lengths + order) + order - 1
    stream = np.full(text_starts[-1], START, np.int32)
    stream[arrays.concat_ranges(text_starts[:-1], lengths)] = word_indices + END + 1
    stream[text_starts[:-1] + lengths] = END
    return stream


def _extract_ngrams(stream: np.ndarray, end_mask: np.ndarray, order: int) -> np.ndarray:
    """Return the n-grams that end at the positions selected by ``end_mask``, one per column."""
    end_positions = np.flatnonzero(end_mask)
    return np.stack(
        [stream.take(end_positions - lag) for lag in reversed(range(order))]
    )


def _lookup_token_ids(vocabulary: CountTable, hashes: np.ndarray) -> np.ndarray:
    """Return the model's token IDs for the start and end tokens, then for a batch's words."""
    return downcast_unsigned(
        np.append([START, END], vocabulary.serial_numbers(hashes) + 1 + UNKNOWN)
    )


def _count_ngrams(
    vocabulary: CountTable,
    table: CountTable,
    wave: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 4 * arrays.SLICE_BYTES):
        words = split_words(batch["text"])
        hashes, word_indices = _factorize_words(words)
        ids = _lookup_token_ids(vocabulary, hashes)
        stream = _build_token_stream(words, word_indices, table.length)
        previous_in_wave = np.roll((ids % table.waves == wave).take(stream), 1)
        grams = ids.take(
            _extract_ngrams(stream, previous_in_wave & (stream != START), table.length)
        )
        yield table.blocks(grams, np.ones((1, grams.shape[1]), np.uint8))


def _derive_lower_order_blocks(
    tables: dict[str, CountTable], name: str, grams: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield an aggregated shard's summary and its partial counts for the next lower order."""
    if name.startswith("contexts"):
        return
    count, lower_order = counts[0], len(grams) - 1
    summary = [
        count.sum(),
        len(count),
        *(np.count_nonzero(count == c) for c in (1, 2, 3, 4)),
    ]
    record = json.dumps(
        {"name": name, **dict(zip(_SUMMARY_FIELDS, map(int, summary)))}
    ).encode()
    # Summaries pass through later stages unchanged, so any well-distributed shard number works.
    yield pa.record_batch(
        {"table": ["summary"], "shard": [len(count)], "rows": [record]}
    )
    if lower_order:
        context_counts = np.stack(
            [downcast_unsigned(count), count == 1, count == 2, count >= 3]
        )
        yield tables[f"contexts{lower_order}"].blocks(grams[:-1], context_counts)
        yield tables[f"grams{lower_order}"].blocks(
            grams[1:], np.ones(counts.shape, np.uint8)
        )


def _collect_summaries(blocks: DataFrame) -> dict[str, dict[str, int]]:
    schema = ", ".join(["name string", *(f"{name} long" for name in _SUMMARY_FIELDS)])
    totals = (
        blocks.select(
            F.from_json(F.col("rows").cast("string"), schema).alias("summary")
        )
        .select("summary.*")
        .groupBy("name")
        .sum(*_SUMMARY_FIELDS)
    )
    return {
        name: dict(zip(_SUMMARY_FIELDS, values)) for name, *values in totals.collect()
    }


def _compute_log_probabilities(
    metadata: _ModelMetadata,
    tables: dict[str, CountTable],
    ids: np.ndarray,
    stream: np.ndarray,
) -> np.ndarray:
    """Return the log10 probability of each token given its context.

    Each distinct n-gram is looked up and smoothed only once.
    """
    total, size, ones, twos = (
        metadata.summaries["grams1"][name] for name in _SUMMARY_FIELDS[:4]
    )
    context_counts = np.array([[total], [ones], [twos], [size - ones - twos]])
    # ``gram_indices`` maps each token to the n-gram in ``grams`` that ends at it, and
    # ``context_indices`` maps each n-gram to its context.
    grams = ids[None]
    gram_indices = stream.astype(np.int64)
    context_indices = np.zeros(len(ids), np.int64)
    probability = 1 / (metadata.distinct_tokens + 1)
    for n in range(1, metadata.order + 1):
        if n > 1:
            context_counts = tables[f"contexts{n - 1}"].look_up(grams)
            previous_indices = np.roll(gram_indices, 1)
            unique_positions, higher_order_indices = arrays.numbered(
                previous_indices << 32 | stream
            )
            context_indices = previous_indices.take(unique_positions)
            probability = probability.take(gram_indices.take(unique_positions))
            grams = np.vstack(
                [
                    grams.take(context_indices, axis=1),
                    ids.take(stream.take(unique_positions)),
                ]
            )
            gram_indices = higher_order_indices
        discounts, (count,) = metadata.discounts(n), tables[f"grams{n}"].look_up(grams)
        total, *follower_counts = context_counts
        backoff_mass = sum(
            discount * num_followers
            for discount, num_followers in zip(discounts[1:], follower_counts)
        )
        total = total.take(context_indices)
        backoff_mass = backoff_mass.take(context_indices)
        smoothed_count = (
            count - discounts.take(count, mode="clip") + backoff_mass * probability
        )
        probability = np.where(
            total > 0, smoothed_count / np.maximum(total, 1), probability
        )
    return np.log10(probability).take(gram_indices[stream != START])


def _score_texts(
    metadata: _ModelMetadata, tables: dict[str, CountTable], texts: pa.Array
) -> pa.Array:
    words = split_words(texts)
    hashes, word_indices = _factorize_words(words)
    ids = _lookup_token_ids(tables["words"], hashes)
    stream = _build_token_stream(words, word_indices, metadata.order)
    tokens = stream[stream != START]
    frequency = np.append([0, metadata.documents], tables["words"].look_up(hashes))
    unigram_log_probs = np.log10(frequency + 1) - math.log10(
        metadata.tokens + metadata.distinct_tokens + 1
    )
    n_tokens = np.diff(words.offsets) + 1
    text_starts = arrays.lengths_to_offsets(n_tokens)[:-1]
    score = np.add.reduceat(
        _compute_log_probabilities(metadata, tables, ids, stream), text_starts
    )
    return arrays.build_struct_array(
        n_tokens=n_tokens,
        n_known=np.add.reduceat(
            (frequency > 0).take(tokens), text_starts, dtype=np.int64
        ),
        unigram_score=np.add.reduceat(unigram_log_probs.take(tokens), text_starts),
        score=score,
        perplexity=10 ** (-score / n_tokens),
    )
