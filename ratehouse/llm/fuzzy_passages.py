"""Remove passages that exactly or approximately duplicate text in an earlier document.

This applies the seed-chain-align approach used by sequence read mappers at the word level:

1. Generate a seed at every word. Seeds are short enough that a duplicate passage is guaranteed to
   share at least one with its source.
2. Join each seed occurrence to its first occurrence in the corpus, which is the one retained.
   A passage shared by a million documents therefore yields a linear, not quadratic, match count.
   Isolated matches that are far too short to form a passage are filtered out.
3. Chain the matches for each document pair and align each chain against the excerpt it spans in
   the earlier document. Overlapping excerpts are merged so that their chains share one copy.
   Alignments that approach an excerpt boundary are recomputed against the full document.
4. A passage can be missed if each of its seeds first occurs in a different, shorter match. Rerun
   steps 2 and 3 on the spans those matches jointly cover, excluding the short matches themselves.
   Repeat with more candidates (``partners``) per seed until every seed's candidates are exhausted.
   A short run of one repeated word only matches runs that also share an adjacent word.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm import arrays, chaining, screening, seed_matches
from ratehouse.llm.frames import (
    KEY_TYPE,
    Materializer,
    keep,
    select_keyed_texts,
    left_join_sparse,
    pack_keyed_rows,
    apply_bloom_filter,
    workspace,
)
from ratehouse.llm.seed_matches import PACKED_SCHEMA, keys_to_arrow
from ratehouse.llm.short_alignments import WordRanges, align_from_anchors
from ratehouse.llm.spans import remove_spans
from ratehouse.llm.words import TokenizedTexts, split_words
from ratehouse.operators.skew import find_hot_keys, salted_join

# Bytes of source context initially fetched on each side of a chain.
MARGIN_BYTES = 512
# Each pass multiplies the number of earlier occurrences matched per seed by this factor.
PARTNER_GROWTH_FACTOR = 16
# Target bytes of text per seed-matching task, and the number of buckets per task.
TASK_BYTES, BUCKETS_PER_TASK = 8 << 20, 4
# Seeds are several times larger than their text, so inputs above WAVE_BYTES are shuffled in
# sequential waves. Each wave's shuffle files are released before the next wave starts.
WAVE_BYTES, SEED_WAVES = 32 << 20, 3
_PASSAGE_SCHEMA = (
    "source_id: long, start: long, end: long, n_words: long, identity: double"
)
# ``positions`` are target word indices; ``lo``, ``hi`` and ``starts`` are source byte offsets.
_EXCERPT_SCHEMA = (
    f"target {KEY_TYPE}, key {KEY_TYPE}, lo int, hi int, "
    "chains array<struct<lo: int, hi: int, positions: array<int>, starts: array<int>>>, "
    "more boolean"
)
# Estimated shuffle size of an excerpt: its text, plus about 128 bytes for its keys and per chain.
_EXCERPT_BYTES_SQL = "hi - lo + 128L * (1 + size(chains))"
_ALIGNMENT_SCHEMA = (
    f"key {KEY_TYPE}, passages array<struct<{_PASSAGE_SCHEMA}, first: long>>, "
    f"cut_short array<struct<key: {KEY_TYPE}, positions: array<int>, starts: array<int>, "
    "pair_bytes: long>>, "
    "stretches array<struct<first: long, stop: long, sought: boolean>>"
)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds for passage matching. Words are split on whitespace and ASCII case-folded."""

    min_words: int = 50
    identity: float = 0.8  # minimum fraction of matching words in the alignment
    longest_gap: int = (
        20  # maximum number of words a single edit within a passage may span
    )
    gap_cost: float = (
        0.05  # penalty per word between chained seeds; each seed word scores 1
    )

    def __post_init__(self) -> None:
        if self.seed_words < 2:
            raise ValueError("A passage of min_words must be sure to hold a seed.")

    @property
    def seed_words(self) -> int:
        """Seed length: every passage has this many matching words with at most one edit inside."""
        # Split the matching words at every second edit; the longest segment is at least the mean.
        lengths = range(self.min_words, 4 * self.min_words)
        edits = (int((1 - self.identity) * length + 1e-9) for length in lengths)
        return min(
            (math.ceil((n - e) / (e // 2 + 1)) for n, e in zip(lengths, edits)),
            default=0,
        )


def find_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return ``key`` and ``passages`` for each document that duplicates part of an earlier one.

    Each passage has the earlier document's ``source_id``, ``start`` and ``end`` byte offsets
    (including trailing whitespace), ``n_words`` and the alignment ``identity``. Documents are
    ordered by id, nulls first. Repetition within a document and duplicate rows are ignored.
    """
    spark = docs.sparkSession
    # Cast to the exact type of materialized keys so that joins can reuse the existing partitioning.
    texts = select_keyed_texts(docs).withColumn("key", F.col("key").cast(KEY_TYPE))
    with workspace(spark) as materialize:
        pass_results, search_texts, partners = [], texts, 1
        size = corpus_size = _collect_sum(texts, F.length("text"))
        while True:
            chains = _build_chains(search_texts, size, partners, rule, materialize)
            search_texts, excerpt_bytes = search_texts.select(
                "key", "text"
            ), _collect_sum(chains, F.expr(_EXCERPT_BYTES_SQL))
            waves = _split_into_waves(
                chains, excerpt_bytes // max(corpus_size, WAVE_BYTES) + 1
            )
            align = partial(
                _compute_alignments,
                search_texts,
                max(size, excerpt_bytes) // len(waves),
                rule,
            )
            wave_results = (
                materialize(align(wave, whole_runs=partners > 1)) for wave in waves
            )
            pass_results.append(alignments := reduce(DataFrame.union, wave_results))
            if chains.filter("more").isEmpty():
                break
            unresolved = alignments.filter("size(stretches) > 0").select(
                "key", "stretches"
            )
            search_texts = materialize(
                apply_bloom_filter(search_texts, unresolved)
                .dropDuplicates(["key"])
                .join(unresolved, "key")
            )
            size, partners = (
                _collect_sum(search_texts, F.length("text")),
                partners * PARTNER_GROWTH_FACTOR,
            )
        alignments = reduce(DataFrame.union, pass_results)
        if not (truncated := alignments.filter("size(cut_short) > 0")).isEmpty():
            chains = materialize(_expand_truncated_chains(truncated))
            size = _collect_sum(chains, F.col("pair_bytes"))
            alignments = alignments.union(
                _compute_alignments(texts, size, rule, chains)
            )
        return keep(
            alignments.select("key", F.explode("passages").alias("passage"))
            .groupBy("key")
            .agg(F.sort_array(F.collect_set("passage")).alias("passages"))
            .withColumn("passages", _deduplicate_passages())
        )


def build_passage_report(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``passages``, ``n_removed`` (bytes) and remaining ``text`` per row."""
    return _cut_repeated_passages(docs, rule).select(
        "key.doc_id", "passages", "n_removed", "text"
    )


def drop_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove repeated passages from ``text`` and update ``n_chars`` if that column exists.

    Rows that lose all their words are dropped. All other rows and columns are unchanged.
    """
    is_changed = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, length).otherwise(F.col("row.n_chars"))
        )
    rows = _cut_repeated_passages(docs, rule).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    return rows.select(row.alias("row")).select("row.*")


def _cut_repeated_passages(docs: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    return (
        left_join_sparse(pack_keyed_rows(docs), find_repeated_passages(docs, rule))
        .withColumn("cut", remove_spans(F.col("row.text"), F.col("passages")))
        .selectExpr(
            "key",
            "row",
            "coalesce(passages, array()) AS passages",
            "cut.n_removed",
            "if(passages IS NULL, row.text, string(cut.kept)) AS text",
        )
    )


def _deduplicate_passages() -> Column:
    """Drop duplicate and fully contained entries from ``passages``, which is sorted by source.

    When a passage has many copies, some share an adjacent word or two by chance. Such matches are
    still attributed to the first source, and the extra words are not removed from the text.
    """
    is_duplicate_sql = (
        f"NOT q.source_id <=> p.source_id AND q.first - p.first < {chaining.RESYNC_WORDS} "
        f"AND p.first + p.n_words - q.first - q.n_words < {chaining.RESYNC_WORDS}"
    )
    merge_sql = f"(kept, p) -> if(exists(kept, q -> {is_duplicate_sql}), kept, array_append(kept, p))"
    is_contained_sql = (
        "q.start <= p.start AND q.end >= p.end AND (q.n_words > p.n_words OR q > p)"
    )
    drop_contained_sql = (
        f"kept -> filter(kept, p -> NOT exists(kept, q -> {is_contained_sql}))"
    )
    empty_array_sql = "slice(array(get(passages, 0)), 1, 0)"
    deduplicated = F.expr(
        f"aggregate(passages, {empty_array_sql}, {merge_sql}, {drop_contained_sql})"
    )
    return F.transform(deduplicated, lambda passage: passage.dropFields("first"))


def _collect_sum(rows: DataFrame, column: Column) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _estimate_num_partitions(texts: DataFrame, size: int) -> int:
    """Estimate from uncompressed bytes, as repetitive text compresses best but takes longest."""
    return max(
        math.ceil(size / TASK_BYTES), texts.sparkSession.sparkContext.defaultParallelism
    )


def _split_into_waves(chains: DataFrame, waves: int) -> list[DataFrame]:
    """Split chains into ``waves`` DataFrames by target hash, keeping each target together."""
    return [
        chains.filter(F.pmod(F.xxhash64("target"), waves) == wave)
        for wave in range(waves)
    ]


def _build_chains(
    texts: DataFrame,
    size: int,
    partners: int,
    rule: PassageMatchConfig,
    materialize: Materializer,
) -> DataFrame:
    """Materialize chains from each ``target`` to the texts (``key``) its seeds first occur in."""
    spark, num_partitions = texts.sparkSession, _estimate_num_partitions(texts, size)
    num_buckets = BUCKETS_PER_TASK * num_partitions
    waves = SEED_WAVES if size > WAVE_BYTES else 1
    # No shuffle here exceeds one wave of seeds, so size for that to limit per-task overhead.
    num_partitions = (
        _estimate_num_partitions(texts, size // waves)
        if partners == 1
        else num_partitions
    )
    lookahead_words = rule.longest_gap + chaining.RESYNC_WORDS
    lengths = seed_matches.MatchLengths(
        rule.seed_words, rule.min_words, lookahead_words
    )
    extract_cores = partial(seed_matches.cores, lengths, num_buckets, waves)
    match_seeds = partial(
        seed_matches.matches, rule.seed_words, partners, num_buckets * partners
    )

    def partition_by_bucket(
        rows: DataFrame, fingerprints: DataFrame | None = None
    ) -> DataFrame:
        if fingerprints is not None:
            rows = rows.unionByName(fingerprints, allowMissingColumns=True)
        fingerprints_first = F.col("records").isNotNull()
        return rows.repartition(num_partitions, "bucket").sortWithinPartitions(
            "bucket", fingerprints_first
        )

    with workspace(spark) as materialize_for_chains:
        with workspace(spark) as materialize_for_anchors:
            seed_waves = (
                texts.mapInArrow(partial(extract_cores, wave), PACKED_SCHEMA)
                for wave in range(waves)
            )
            wave_matches = (
                partition_by_bucket(seeds).mapInArrow(match_seeds, PACKED_SCHEMA)
                for seeds in seed_waves
            )
            matches = reduce(
                DataFrame.union,
                (
                    map(materialize_for_anchors, wave_matches)
                    if waves > 1
                    else wave_matches
                ),
            )
            # Skip screening on later passes, which only search spans already dense with matches.
            if partners > 1:
                return materialize(
                    partition_by_bucket(matches).mapInArrow(
                        partial(_chain_matches, rule), _EXCERPT_SCHEMA
                    )
                )
            fingerprints = texts.mapInArrow(
                partial(screening.marks, num_buckets), screening.FINGERPRINT_SCHEMA
            )
            fingerprints = materialize_for_chains(fingerprints)
            build_probes = partial(screening.probes, lengths, num_buckets)
            probes = partition_by_bucket(matches, fingerprints).mapInArrow(
                build_probes, PACKED_SCHEMA
            )
            probes = materialize_for_chains(probes) if waves > 1 else probes
        evaluate_probes = partial(screening.verdicts, lengths, num_buckets)
        probe_results = partition_by_bucket(
            partition_by_bucket(probes, fingerprints).mapInArrow(
                evaluate_probes, PACKED_SCHEMA
            )
        )
        return materialize(
            probe_results.mapInArrow(
                partial(_chain_screened_anchors, rule, lengths), _EXCERPT_SCHEMA
            )
        )


def _expand_truncated_chains(alignments: DataFrame) -> DataFrame:
    """Merge each document pair's truncated chains into one chain spanning the entire source."""
    return (
        alignments.select(F.col("key").alias("target"), F.inline("cut_short"))
        .groupBy("target", "key", "pair_bytes")
        .agg(
            F.flatten(F.collect_list(F.arrays_zip("positions", "starts"))).alias(
                "anchors"
            )
        )
        .select("target", "key", "pair_bytes", "anchors.positions", "anchors.starts")
        .withColumns({"lo": F.lit(0), "hi": F.lit(2**31 - 1)})
        .withColumn("chains", F.array(F.struct("lo", "hi", "positions", "starts")))
        .drop("positions", "starts")
    )


def _compute_alignments(
    texts: DataFrame,
    size: int,
    rule: PassageMatchConfig,
    chains: DataFrame,
    *,
    whole_runs: bool = False,
) -> DataFrame:
    excerpt = F.expr("substring(text, lo + 1, hi - lo)").alias("excerpt")
    excerpt_struct = F.struct(
        "key", "lo", F.length("text").alias("source_bytes"), "chains", excerpt
    )
    sources, targets = (
        apply_bloom_filter(texts, chains.select(F.col(key_col).alias("key")))
        for key_col in ("key", "target")
    )
    targets = targets.repartition(
        num_partitions := _estimate_num_partitions(texts, size), "key"
    ).dropDuplicates(["key"])
    excerpts_by_target = (
        _join_source_text(chains, sources.repartition("key").dropDuplicates(["key"]))
        .select(F.col("target").alias("key"), excerpt_struct.alias("excerpt"))
        .repartition(num_partitions, "key")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("excerpt")).alias("excerpts"))
    )
    align = partial(_align_chains, rule, whole_runs)
    return targets.join(excerpts_by_target, "key").mapInArrow(align, _ALIGNMENT_SCHEMA)


def _join_source_text(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Join chains to source texts, salting only hot keys so the rest avoid a second shuffle."""
    hot_keys = find_hot_keys(chains, ["key"])
    if hot_keys is None:
        return chains.join(texts, "key")
    skewed_inputs = (df.join(hot_keys, "key", "left_semi") for df in (chains, texts))
    unskewed_join = chains.join(hot_keys, "key", "left_anti").join(texts, "key")
    return unskewed_join.unionByName(salted_join(*skewed_inputs, ["key"]))


def _chain_matches(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matches = seed_matches.coalesce_records(
        seed_matches.unpack_records(batches, seed_matches.MATCH_DTYPE)
    )
    return _chain_anchors(
        rule, map(partial(seed_matches.anchors, rule.seed_words), matches)
    )


def _chain_screened_anchors(
    rule: PassageMatchConfig,
    lengths: seed_matches.MatchLengths,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _chain_anchors(
        rule, screening.filter_candidate_anchors(lengths, rule.identity, batches)
    )


def _chain_anchors(
    rule: PassageMatchConfig, buckets: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Chain the anchors for each target-source pair. Self-matches get an empty excerpt."""
    for anchors in filter(len, buckets):
        pair = seed_matches.assign_pair_ids(anchors)
        order = arrays.argsort_columns(
            pair, anchors["position"], anchors["source"]["position"]
        )
        anchors = anchors.take(order)
        pair = pair.take(order)
        target = anchors["key"]
        position = anchors["position"]
        source = anchors["source"]
        is_self_match = seed_matches.is_self_match(anchors)
        anchor_indices, chain_offsets = _group_anchors_into_chains(
            pair, position, source["position"], is_self_match, rule
        )
        first = anchor_indices[chain_offsets[:-1]]
        last = anchor_indices[chain_offsets[1:] - 1]
        lo = np.maximum(source["start"][first] - MARGIN_BYTES, 0)
        hi = np.where(is_self_match[first], lo, source["start"][last] + MARGIN_BYTES)
        chains = arrays.build_struct_array(
            lo=lo,
            hi=hi,
            positions=arrays.build_list_array(position[anchor_indices], chain_offsets),
            starts=arrays.build_list_array(
                source["start"][anchor_indices], chain_offsets
            ),
        )
        order, group_starts = _group_overlapping_ranges(pair[first], lo, hi)
        first = first[order[group_starts]]
        yield pa.record_batch(
            {
                "target": keys_to_arrow(target[first]),
                "key": keys_to_arrow(source["key"][first]),
                "lo": lo[order[group_starts]],
                "hi": np.maximum.reduceat(hi[order], group_starts),
                "chains": arrays.build_list_array(
                    chains.take(order), np.append(group_starts, len(order))
                ),
                "more": anchors["more"][first],
            }
        )


def _group_anchors_into_chains(
    pair: np.ndarray,
    target_pos: np.ndarray,
    source_pos: np.ndarray,
    is_self_match: np.ndarray,
    rule: PassageMatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted anchors into chains; return anchor indices in chain order and chain offsets."""
    seed_score = rule.seed_words
    anchor_indices = np.arange(len(pair))
    offsets = [*arrays.find_run_starts(pair).tolist(), len(pair)]
    # Fast path: anchors that are in order and close together in both texts already form one chain.
    is_colinear = (np.diff(source_pos) > 0) & (
        rule.gap_cost * np.diff(target_pos + source_pos) < seed_score - 1e-6
    )
    is_break = (np.diff(pair) == 0) & ~is_colinear & ~is_self_match[1:]
    for pair_id in arrays.distinct(pair[1:][is_break]).tolist():
        pair_slice = slice(first := offsets[pair_id], offsets[pair_id + 1])
        targets = target_pos[pair_slice].tolist()
        sources = source_pos[pair_slice].tolist()
        chain_order = []
        for chain in chaining.chains(targets, sources, seed_score, rule.gap_cost):
            offsets.append(first + len(chain_order))
            chain_order += chain
        anchor_indices[pair_slice] = anchor_indices[pair_slice][chain_order]
    return anchor_indices, arrays.distinct(np.array(offsets))


def _group_overlapping_ranges(
    pair: np.ndarray, lo: np.ndarray, hi: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Argsort byte ranges by pair and start; return the order and each overlap group's start."""
    lo, hi = pair << 32 | lo, pair << 32 | hi
    order = np.argsort(lo, kind="stable")
    prev_max_hi = np.append(-1, np.maximum.accumulate(hi[order])[:-1])
    return order, np.flatnonzero(lo[order] > prev_max_hi)


def _align_chains(
    rule: PassageMatchConfig, whole_runs: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's passages, truncated chains that need more context, and unresolved spans.

    With ``whole_runs``, a partially matched run of one repeated word counts as fully matched.
    """
    for batch in _split_batches_by_excerpt_size(batches):
        words = split_words(batch["text"])
        excerpts = _ExcerptBatch(batch["excerpts"], words, rule)
        if whole_runs:
            excerpts.settle_runs()
        *int_columns, identity = (
            np.array(excerpts.align(), float).reshape(-1, 4).T.copy()
        )
        chain, first, stop = np.int64(int_columns)
        if whole_runs:
            excerpts.quote_whole_runs()
        text_idx = excerpts.text[chain]
        text_ends = arrays.flatten_strings(batch["text"])[1][1:]
        end = np.minimum(
            np.append(words.starts, text_ends[-1])[stop], text_ends[text_idx]
        )
        passages = arrays.build_struct_array(
            source_id=excerpts.chains.field("key").field("doc_id").take(chain),
            start=words.starts[first] - words.text_starts[text_idx],
            end=end - words.text_starts[text_idx],
            n_words=stop - first,
            identity=identity,
            first=first - words.offsets[text_idx],
        )
        truncated = np.flatnonzero(excerpts.is_cut_short)
        unresolved = _collect_unresolved_spans(
            excerpts,
            ~_build_coverage_mask(first, stop, len(words)),
            words.offsets,
            rule,
        )
        group_by_text = partial(_group_into_lists, len(batch))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "passages": group_by_text(text_idx, passages),
                "cut_short": group_by_text(
                    excerpts.text[truncated], excerpts.chains.take(truncated)
                ),
                "stretches": group_by_text(*unresolved),
            }
        )


def _split_batches_by_excerpt_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the texts and excerpts in each total about ``arrays.SLICE_BYTES``."""
    for batch in batches:
        excerpt_structs, offsets = arrays.flatten_lists(batch["excerpts"])
        excerpt_offsets = arrays.flatten_strings(excerpt_structs.field("excerpt"))[1][
            offsets
        ]
        row_sizes = np.diff(excerpt_offsets + arrays.flatten_strings(batch["text"])[1])
        for rows in arrays.iter_bounded_slices(row_sizes, arrays.SLICE_BYTES):
            yield batch[rows]


def _group_into_lists(count: int, owners: np.ndarray, values: pa.Array) -> pa.Array:
    """Group ``values`` into ``count`` lists, given each value's list index in sorted ``owners``."""
    return arrays.build_list_array(
        values, np.searchsorted(owners, np.arange(count + 1))
    )


def _build_coverage_mask(
    first: np.ndarray, stop: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over ``length`` words that is true inside any ``[first, stop)`` span."""
    edges = np.column_stack(arrays.merge_intervals(first, stop)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 > 0, np.diff(edges, prepend=0, append=length)
    )


class _ExcerptBatch:
    """A batch of chains, each with its window into an excerpt, and their alignment results.

    Positions are word indices into the concatenated targets or the concatenated excerpts.
    """

    def __init__(
        self, excerpt_lists: pa.Array, targets: TokenizedTexts, rule: PassageMatchConfig
    ) -> None:
        excerpts, excerpt_offsets = arrays.flatten_lists(excerpt_lists)
        words = split_words(excerpts.field("excerpt"))
        chains, chain_offsets = arrays.flatten_lists(excerpts.field("chains"))
        excerpt_idx = arrays.offsets_to_row_indices(chain_offsets)
        target_idx = arrays.offsets_to_row_indices(excerpt_offsets)
        keys = seed_matches.get_key_columns(
            seed_matches.keys_from_arrow(excerpts.field("key"))
        )
        pair_offsets = np.append(
            arrays.find_run_starts(target_idx, *keys), len(excerpts)
        )
        self.text = target_idx[excerpt_idx]
        self._pair = arrays.offsets_to_row_indices(pair_offsets)[excerpt_idx]
        source_bytes = excerpts.field("source_bytes").to_numpy()[excerpt_idx]
        self.chains = arrays.build_struct_array(
            key=excerpts.field("key").take(excerpt_idx),
            positions=chains.field("positions"),
            starts=chains.field("starts"),
            pair_bytes=source_bytes
            + np.diff(targets.text_starts, append=len(targets.data))[self.text],
        )
        self._rule = rule
        self._core = seed_matches.get_core_length(rule.seed_words)

        base_offset = (words.text_starts - excerpts.field("lo").to_numpy())[excerpt_idx]
        lo = chains.field("lo").to_numpy()
        hi = np.minimum(chains.field("hi").to_numpy(), source_bytes)
        first = np.searchsorted(words.ends, base_offset + lo, "right")
        stop = np.searchsorted(words.starts, base_offset + hi)
        # Words truncated by a window boundary must not match anything.
        first_whole = np.searchsorted(words.starts, base_offset + lo)
        stop_whole = np.searchsorted(words.ends, base_offset + hi, "right")
        self._ours = WordRanges(
            targets.hashes(), *targets.offsets[[self.text, self.text + 1]]
        )
        self._theirs = WordRanges(words.hashes(), first_whole, stop_whole)
        self._offsets = targets.offsets, words.offsets
        self._inner = first + _get_edge_margin_words(rule) * (
            lo > 0
        ), stop - _get_edge_margin_words(rule) * (hi < source_bytes)

        starts, anchor_offsets = arrays.flatten_lists(chains.field("starts"))
        chain = arrays.offsets_to_row_indices(anchor_offsets)
        target_pos = (
            self._ours.first[chain] + chains.field("positions").flatten().to_numpy()
        )
        source_pos = np.searchsorted(
            words.starts, starts.to_numpy() + base_offset[chain]
        )
        is_self_match = (first >= stop)[chain]
        remaining_words = stop[chain] - source_pos
        self._anchors = np.stack([chain, target_pos, source_pos])[
            :, ~is_self_match & (remaining_words > 0)
        ]
        self.is_cut_short = np.zeros(len(chains), bool)
        self.is_cut_short[
            chain[
                ~is_self_match
                & (hi < source_bytes)[chain]
                & (remaining_words <= self._core)
            ]
        ] = True
        self.is_quoted = np.zeros(len(targets), bool)
        self.is_repeated = _build_coverage_mask(
            target_pos[is_self_match],
            target_pos[is_self_match] + self._core,
            len(targets),
        )

    def settle_runs(self) -> None:
        """Bulk-align anchors that match only a short run of one repeated word, with no context.

        These anchors are then removed from their chains.
        """
        (chain, target_pos, source_pos), max_gap = self._anchors, self._rule.longest_gap
        if not len(chain):
            return
        target_runs = chaining.WordRuns(
            self._ours.words, self._offsets[0], target_pos, max_gap
        )
        source_runs = chaining.WordRuns(
            self._theirs.words, self._offsets[1], source_pos, max_gap
        )
        words_before, words_after = target_runs.aligned_with(source_runs)
        is_resolved = (words_after >= self._core) & (
            words_before + words_after < self._rule.min_words
        )
        is_resolved &= ~self._nears_edge(
            chain, source_pos - words_before, source_pos + words_after
        )
        self._quote(
            (target_pos - words_before)[is_resolved],
            (target_pos + words_after)[is_resolved],
        )
        self._anchors = self._anchors[:, ~is_resolved]

    def align(self) -> list[tuple[int, int, int, float]]:
        """Return passages as (chain, first word, exclusive stop word, identity), ordered by text.

        Skips anchors already covered by an alignment of the same chain or a same-source passage.
        """
        rule = self._rule
        anchors = self._anchors_in_order()
        short_alignments = align_from_anchors(
            self._ours, self._theirs, anchors, rule.longest_gap
        )
        run_offsets, (starts, ends, shifts) = (
            short_alignments.offsets.tolist(),
            short_alignments.runs.tolist(),
        )
        passages = []
        used_alignments = []
        extended_spans = []
        covering_pair = np.full(len(self.is_quoted), -1, np.int32)
        covering_pair_view = memoryview(covering_pair)
        end_by_shift = {}
        current_chain = None
        extend_anchor = self._follower()
        columns = np.vstack(
            [anchors, self._pair[anchors[0]], short_alignments.of_anchor]
        )
        for chain, target_pos, source_pos, pair, alignment_idx in zip(
            *map(memoryview, columns)
        ):
            if covering_pair_view[target_pos] == pair:
                continue
            if chain != current_chain:
                end_by_shift, current_chain = {}, chain
            elif end_by_shift.get(target_pos - source_pos, 0) > target_pos:
                continue
            if alignment_idx >= 0:
                used_alignments += chain, alignment_idx
                run_slice = slice(
                    run_offsets[alignment_idx], run_offsets[alignment_idx + 1]
                )
                end_by_shift.update(zip(shifts[run_slice], ends[run_slice]))
                if ends[run_slice.stop - 1] - starts[run_slice.start] < rule.min_words:
                    continue
                runs = [*zip(starts[run_slice], ends[run_slice], shifts[run_slice])]
            elif runs := extend_anchor(chain, target_pos, source_pos):
                (start, _, first_shift), (_, end, last_shift) = runs[0], runs[-1]
                extended_spans += chain, start - first_shift, end - last_shift
                for start, end, shift in runs:
                    self.is_quoted[start:end], end_by_shift[shift] = True, end
            for first, stop, identity in chaining.passages(
                runs, rule.identity, rule.min_words
            ):
                passages.append((chain, first, stop, identity))
                covering_pair[first : stop - self._core + 1] = pair
        chain, alignment_idx = np.int64(used_alignments).reshape(-1, 2).T
        start, end, shift = short_alignments.runs
        first = short_alignments.offsets[alignment_idx]
        stop = short_alignments.offsets[alignment_idx + 1]
        self._quote(
            *short_alignments.runs[:2, _build_coverage_mask(first, stop, len(start))]
        )
        source_spans = [chain, (start - shift)[first], (end - shift)[stop - 1]]
        source_spans = np.hstack(
            [source_spans, np.int64(extended_spans).reshape(-1, 3).T]
        )
        self.is_cut_short[source_spans[0, self._nears_edge(*source_spans)]] = True
        return passages

    def quote_whole_runs(self) -> None:
        """Mark a whole run of one repeated word as matched if at least a core length of it is."""
        starts = arrays.find_run_starts(
            self._ours.words, arrays.offsets_to_row_indices(self._offsets[0])
        )
        is_run_matched = (
            np.add.reduceat(self.is_quoted, starts, dtype=np.int64) >= self._core
        )
        self.is_quoted |= is_run_matched.repeat(
            np.diff(starts, append=len(self.is_quoted))
        )

    def _quote(self, first: np.ndarray, stop: np.ndarray) -> None:
        self.is_quoted |= _build_coverage_mask(first, stop, len(self.is_quoted))

    def _nears_edge(
        self, chain: np.ndarray, first: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        return (first < self._inner[0][chain]) | (stop > self._inner[1][chain])

    def _anchors_in_order(self) -> np.ndarray:
        """Sort anchors by document pair, then by chain and anchor position in the target."""
        sort_keys = {"pair": self._pair}
        for name in ("positions", "starts"):
            values, offsets = arrays.flatten_lists(self.chains.field(name))
            # Big-endian encoding preserves the lexicographic order of the integer lists.
            sort_keys[name] = arrays.build_binary_array(
                values.to_numpy().astype(">u4").tobytes(), 4 * offsets
            )
        order = pc.sort_indices(
            pa.record_batch(sort_keys), [(name, "ascending") for name in sort_keys]
        )
        chain, target_pos, source_pos = self._anchors
        return self._anchors[
            :,
            arrays.argsort_columns(
                np.argsort(order.to_numpy())[chain], target_pos, source_pos
            ),
        ]

    def _follower(self) -> Callable[[int, int, int], list[tuple[int, int, int]]]:
        """Return a function that extends a single anchor into an alignment of any length."""

        @lru_cache(maxsize=2)
        def get_padded_words(side: int, first: int, stop: int) -> list[int]:
            # Sentinels at both ends represent text outside the window and never match.
            return [
                side,
                *(self._ours, self._theirs)[side].words[first:stop].tolist(),
                side,
            ]

        def extend_anchor(
            chain: int, target_pos: int, source_pos: int
        ) -> list[tuple[int, int, int]]:
            first, stop, source_first, source_stop = ranges[chain].tolist()
            texts = get_padded_words(0, first, stop), get_padded_words(
                1, source_first, source_stop
            )
            base = first - 1
            window_shift = first - source_first
            runs = chaining.align(
                *texts,
                target_pos - base,
                source_pos + window_shift - base,
                self._rule.longest_gap,
            )
            return [
                (start + base, end + base, shift + window_shift)
                for start, end, shift in runs
            ]

        ranges = np.column_stack([*self._ours[1:], *self._theirs[1:]])
        return extend_anchor


def _get_edge_margin_words(rule: PassageMatchConfig) -> int:
    """Return the distance from an excerpt boundary within which an alignment may be truncated."""
    # An excerpt may end mid-word, so its outermost words are treated as missing.
    return rule.longest_gap + chaining.RESYNC_WORDS + 1


def _collect_unresolved_spans(
    excerpts: _ExcerptBatch,
    is_retained: np.ndarray,
    offsets: np.ndarray,
    rule: PassageMatchConfig,
) -> tuple[np.ndarray, pa.Array]:
    """Return the text indices and the corresponding spans to search in the next pass."""
    candidate_spans = _find_unmatched_spans(
        excerpts.is_quoted & is_retained, offsets, rule
    )
    # Self-matches can mask an earlier source, but do not by themselves make a text a duplicate.
    has_self_match = (
        np.diff(np.searchsorted(np.flatnonzero(excerpts.is_repeated), offsets)) > 0
    )
    is_matched = excerpts.is_repeated | excerpts.is_quoted & has_self_match.repeat(
        np.diff(offsets)
    )
    spans = np.int64(
        candidate_spans + _find_unmatched_spans(is_matched & is_retained, offsets, rule)
    ).reshape(-1, 3)
    order = np.argsort(spans[:, 0], kind="stable")
    text_idx, first, stop = spans[order].T.copy()
    return text_idx, arrays.build_struct_array(
        first=first, stop=stop, sought=order < len(candidate_spans)
    )


def _find_unmatched_spans(
    is_candidate: np.ndarray, offsets: np.ndarray, rule: PassageMatchConfig
) -> list[tuple[int, int, int]]:
    """Find (text, first, stop) spans that would be passages if one source had all their candidates."""
    # Pad with one word between texts so that spans cannot merge across text boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    results = []
    edges = np.flatnonzero(np.diff(np.insert(is_candidate, offsets, False))).reshape(
        -1, 2
    )
    span_offsets = np.searchsorted(edges[:, 0], padded_offsets)
    candidate_counts = np.diff(
        arrays.lengths_to_offsets(edges[:, 1] - edges[:, 0])[span_offsets]
    )
    for text_idx in np.flatnonzero(
        candidate_counts >= int(rule.identity * rule.min_words)
    ).tolist():
        spans = (
            edges[span_offsets[text_idx] : span_offsets[text_idx + 1]]
            - padded_offsets[text_idx]
        ).tolist()
        runs = [(first, stop, 0) for first, stop in spans]
        passages = chaining.passages(runs, rule.identity, rule.min_words)
        results += [(text_idx, first, stop) for first, stop, _ in passages]
    return results
